-- needs: silver_transactions, silver_accounts
-- Per account ID missing from the account master: orphan rows, dollars and date span.
SELECT account_id, CAST(count(*) AS BIGINT) AS txn_count,
  CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS total_amount_usd,
  min(transaction_date) AS first_txn_date, max(transaction_date) AS last_txn_date
FROM silver_transactions WHERE account_id NOT IN (SELECT account_id FROM silver_accounts)
GROUP BY account_id
