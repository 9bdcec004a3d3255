-- needs: silver_transactions
-- Each account's first transaction with each counterparty.
SELECT account_id, counterparty_id, transaction_id, transaction_timestamp AS first_time, amount_usd AS first_amount_usd,
  is_high_risk_counterparty_country, CAST(count(*) OVER (PARTITION BY account_id, counterparty_id) AS BIGINT) AS txn_count
FROM silver_transactions
WHERE transaction_timestamp IS NOT NULL AND counterparty_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, counterparty_id ORDER BY transaction_timestamp, transaction_id,
        amount_usd ASC NULLS FIRST, is_high_risk_counterparty_country ASC NULLS FIRST) = 1
