-- needs: silver_transactions
-- Per transaction: the account's trailing 7-day sum and count.
SELECT transaction_id, account_id, transaction_timestamp, rolling_7day_txn_sum, txn_count_velocity_7day FROM silver_transactions
