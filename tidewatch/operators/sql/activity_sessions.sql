-- needs: typed_transactions
-- Longest runs of an account's transactions with at most 72 hours from each to the next.
SELECT account_id, min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
  count(*) AS txn_count,
  CAST(coalesce(sum(amount_usd) FILTER (direction = 'credit'), 0) AS DECIMAL(28,2)) AS credit_amount_usd,
  CAST(coalesce(sum(amount_usd) FILTER (direction = 'debit'), 0) AS DECIMAL(28,2)) AS debit_amount_usd
FROM (
  SELECT *, sum(CASE WHEN transaction_timestamp <= before + INTERVAL 72 HOURS THEN 0 ELSE 1 END)
    OVER (PARTITION BY account_id ORDER BY transaction_timestamp ROWS UNBOUNDED PRECEDING) AS session_number
  FROM (
    SELECT *, lag(transaction_timestamp) OVER (PARTITION BY account_id ORDER BY transaction_timestamp) AS before
    FROM typed_transactions WHERE transaction_timestamp IS NOT NULL
  ) t
) s
GROUP BY account_id, session_number
