-- needs: silver_transactions
-- Silver transaction features as a full rebuild gives them.
SELECT transaction_id, account_id, transaction_timestamp, amount_usd, rolling_7day_txn_sum, txn_count_velocity_7day,
  days_since_last_txn, is_high_risk_counterparty_country
FROM silver_transactions
