-- needs: silver_customers, customer_base_risk, silver_accounts, silver_transactions, alert_candidates
-- One profile row per resolved customer.
SELECT c.customer_id_resolved, c.risk_rating, c.pep_flag, b.customer_base_risk_score,
  CAST(count(l.account_id) AS BIGINT) AS account_count,
  CAST(coalesce(sum(t.n), 0) AS BIGINT) AS txn_count,
  CAST(coalesce(sum(t.amt), 0) AS DECIMAL(28,2)) AS total_amount_usd,
  CAST(coalesce(sum(t.hr), 0) AS BIGINT) AS high_risk_txn_count,
  CAST(coalesce(sum(a.n), 0) AS BIGINT) AS alert_count
FROM silver_customers c
LEFT JOIN customer_base_risk b ON b.customer_id_resolved = c.customer_id_resolved
LEFT JOIN (SELECT DISTINCT customer_id_resolved, account_id FROM silver_accounts) l ON l.customer_id_resolved = c.customer_id_resolved
LEFT JOIN (SELECT account_id, count(*) AS n, sum(amount_usd) AS amt, count(*) FILTER (WHERE is_high_risk_counterparty_country) AS hr
           FROM silver_transactions GROUP BY account_id) t ON t.account_id = l.account_id
LEFT JOIN (SELECT account_id, count(*) AS n FROM alert_candidates GROUP BY account_id) a ON a.account_id = l.account_id
GROUP BY c.customer_id_resolved, c.risk_rating, c.pep_flag, b.customer_base_risk_score
