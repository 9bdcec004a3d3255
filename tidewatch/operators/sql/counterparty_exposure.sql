-- needs: silver_transactions
-- Per counterparty: volume, accounts, countries, high-risk rows and name variants.
SELECT counterparty_id, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount_usd,
  CAST(count(DISTINCT account_id) AS BIGINT) AS account_count,
  CAST(count(DISTINCT counterparty_country_standardized) AS BIGINT) AS country_count,
  CAST(count(*) FILTER (WHERE is_high_risk_counterparty_country) AS BIGINT) AS high_risk_txn_count,
  CAST(count(DISTINCT upper(trim(counterparty_name))) AS BIGINT) AS name_variants
FROM silver_transactions WHERE counterparty_id IS NOT NULL
GROUP BY counterparty_id
