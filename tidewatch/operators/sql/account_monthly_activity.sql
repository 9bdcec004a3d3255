-- needs: silver_transactions
-- Monthly inflow, outflow and counts per account.
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE direction = 'credit'), 0) AS DECIMAL(28,2)) AS credit_amount,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE direction = 'debit'), 0) AS DECIMAL(28,2)) AS debit_amount,
  CAST(count(*) AS BIGINT) AS txn_count,
  CAST(count(*) FILTER (WHERE channel = 'CASH') AS BIGINT) AS cash_count,
  CAST(count(DISTINCT counterparty_id) AS BIGINT) AS distinct_counterparties
FROM silver_transactions WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
