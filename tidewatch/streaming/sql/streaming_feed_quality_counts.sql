-- needs: arrivals, silver_accounts
-- Per arriving batch: rows and defects.
SELECT b.load_date, CAST(count(*) AS BIGINT) AS rows_loaded,
  CAST(count(*) FILTER (WHERE is_amount_unparseable) AS BIGINT) AS unparseable_amount,
  CAST(count(*) FILTER (WHERE is_txn_timestamp_unparseable) AS BIGINT) AS unparseable_timestamp,
  CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('ACH', 'CARD', 'CASH', 'WIRE')) AS BIGINT) AS unknown_channel,
  CAST(count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM silver_accounts)) AS BIGINT) AS unknown_account,
  CAST(count(*) - coalesce(max(f.new_ids), 0) AS BIGINT) AS repeated_id
FROM arrivals b
LEFT JOIN (SELECT first_date, count(*) AS new_ids FROM (SELECT transaction_id, min(load_date) AS first_date FROM arrivals GROUP BY 1) GROUP BY 1) f
  ON f.first_date IS NOT DISTINCT FROM b.load_date
GROUP BY b.load_date
