-- needs: silver_transactions
-- Per day: rows and distinct accounts and counterparties.
SELECT transaction_date, CAST(count(*) AS BIGINT) AS txn_count, CAST(count(DISTINCT account_id) AS BIGINT) AS approx_accounts,
  CAST(count(DISTINCT counterparty_id) AS BIGINT) AS approx_counterparties
FROM silver_transactions WHERE transaction_date IS NOT NULL GROUP BY transaction_date
