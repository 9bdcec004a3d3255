-- needs: fact_transactions
-- Active accounts and those with a structuring-flagged transaction.
SELECT CAST(count(DISTINCT account_id) AS BIGINT) AS total_active_accounts,
  CAST(count(DISTINCT CASE WHEN structuring_flag THEN account_id END) AS BIGINT) AS accounts_with_structuring_pattern
FROM fact_transactions
