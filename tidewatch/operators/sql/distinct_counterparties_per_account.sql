-- needs: bronze_transactions
-- Distinct counterparties and rows per account.
SELECT account_id, CAST(count(DISTINCT counterparty_id) AS BIGINT) AS approx_counterparties, CAST(count(*) AS BIGINT) AS txn_count
FROM bronze_transactions GROUP BY account_id
