-- needs: fact_alert_rows, dim_account, dim_customer
-- Month-end snapshot per customer: base score and running count of month-end SAR alerts.
SELECT customer_id, CAST(strftime(alert_date, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(score AS DECIMAL(5,2)) AS customer_risk_score,
  CAST(sum(sars) OVER (PARTITION BY customer_id ORDER BY alert_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_sar_count
FROM (
  SELECT a.customer_id, f.alert_date, count(*) FILTER (WHERE f.alert_to_sar_flag) AS sars, min(c.customer_base_risk_score) AS score
  FROM fact_alert_rows f
  JOIN dim_account a ON a.account_id = f.account_id
  JOIN dim_customer c ON c.customer_id = a.customer_id AND c.is_current
  WHERE f.alert_date = last_day(f.alert_date)
  GROUP BY a.customer_id, f.alert_date
) s
