-- needs: silver_transactions, ranked_accounts
-- Customer cash days at or over 10,000.00, split deposits flagged.
SELECT o.customer_id_resolved, t.transaction_date, t.direction,
  CAST(sum(t.amount_usd) AS DECIMAL(28,2)) AS total_amount_usd, CAST(count(*) AS BIGINT) AS txn_count,
  CAST(count(DISTINCT t.account_id) AS BIGINT) AS account_count, CAST(max(t.amount_usd) AS DECIMAL(18,2)) AS max_single_amount,
  max(t.amount_usd) < 10000.00 AS is_split
FROM silver_transactions t JOIN ranked_accounts o ON o.account_id = t.account_id AND o.rn = 1
WHERE t.channel = 'CASH' AND t.amount_usd IS NOT NULL AND t.transaction_date IS NOT NULL
GROUP BY o.customer_id_resolved, t.transaction_date, t.direction
HAVING sum(t.amount_usd) >= 10000.00
