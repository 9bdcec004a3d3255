-- needs: silver_transactions
-- Transactions whose counterparty country is on the sanctions list.
SELECT transaction_id, account_id, counterparty_country_standardized, amount_usd, transaction_timestamp
FROM silver_transactions WHERE is_high_risk_counterparty_country
