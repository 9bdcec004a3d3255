-- needs: on_time_arrivals
-- Per on-time row: 7-day count and sum over on-time rows of the account that had arrived by its batch.
WITH kept AS (
  SELECT row_number() OVER () AS rid, * FROM on_time_arrivals
  WHERE batch_watermark_base IS NULL OR transaction_timestamp >= batch_watermark_base - INTERVAL 7 DAYS
)
SELECT k.transaction_id, k.account_id, k.transaction_timestamp,
  CAST(coalesce(sum(o.amount_usd), 0) AS DECIMAL(28,2)) AS rolling_7day_txn_sum, CAST(count(*) AS BIGINT) AS txn_count_velocity_7day
FROM kept k JOIN kept o ON o.account_id = k.account_id AND o.load_date <= k.load_date
  AND o.transaction_timestamp BETWEEN k.transaction_timestamp - INTERVAL 7 DAYS AND k.transaction_timestamp
GROUP BY k.rid, k.transaction_id, k.account_id, k.transaction_timestamp
