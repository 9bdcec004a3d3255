-- needs: typed_transactions
-- Exact numbers of transactions, accounts and counterparties in the 30 days up to each date.
SELECT d.transaction_date, count(*) AS txn_count, count(DISTINCT t.account_id) AS approx_accounts,
  count(DISTINCT t.counterparty_id) AS approx_counterparties
FROM (SELECT DISTINCT CAST(transaction_timestamp AS DATE) AS transaction_date FROM typed_transactions
      WHERE transaction_timestamp IS NOT NULL) d
JOIN typed_transactions t
  ON CAST(t.transaction_timestamp AS DATE) BETWEEN d.transaction_date - 29 AND d.transaction_date
GROUP BY d.transaction_date
