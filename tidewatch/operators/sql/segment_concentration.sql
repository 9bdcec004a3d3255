-- needs: dim_customer, dim_account, fact_alert_rows
-- Share of current customers and of alert rows per rating and PEP segment.
SELECT c.risk_rating, c.pep_flag, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customer_count,
  CAST(round(100.0 * count(DISTINCT c.customer_id) / (SELECT count(*) FROM dim_customer WHERE is_current), 2) AS DECIMAL(10,2)) AS pct_of_customers,
  CAST(count(f.alert_key) AS BIGINT) AS alert_count,
  CAST(round(100.0 * count(f.alert_key) / nullif((SELECT count(*) FROM fact_alert_rows), 0), 2) AS DECIMAL(10,2)) AS pct_of_alerts
FROM dim_customer c
LEFT JOIN dim_account a ON a.customer_id = c.customer_id
LEFT JOIN fact_alert_rows f ON f.account_id = a.account_id
WHERE c.is_current
GROUP BY c.risk_rating, c.pep_flag
