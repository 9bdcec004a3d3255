-- needs: on_time_arrivals
-- Hourly counts and amounts per channel of rows kept by a 2-day watermark.
SELECT CAST(date_trunc('hour', transaction_timestamp) AS TIMESTAMP) AS window_start, channel,
  CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount_usd
FROM on_time_arrivals
WHERE batch_watermark_base IS NULL OR transaction_timestamp >= batch_watermark_base - INTERVAL 2 DAYS
GROUP BY 1, 2
