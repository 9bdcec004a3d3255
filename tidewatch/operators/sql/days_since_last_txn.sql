-- needs: silver_transactions
-- Per transaction: calendar days since the account's previous transaction.
SELECT transaction_id, account_id, transaction_timestamp, days_since_last_txn FROM silver_transactions
