-- needs: dim_account, fact_transactions
-- Per account with transactions: any structuring flag.
SELECT a.account_id, bool_or(t.structuring_flag) AS structuring_flag
FROM dim_account a JOIN fact_transactions t ON t.account_id = a.account_id
GROUP BY a.account_id
