-- needs: fact_alert_rows
-- Monthly SLA compliance of dispositions up to 2026-06-30.
SELECT CAST(year(disposition_date) AS INTEGER) AS year, CAST(month(disposition_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS disposed_alert_count,
  CAST(count(*) FILTER (WHERE is_sla_overdue_flag) AS BIGINT) AS overdue_count,
  CAST(round(100.0 * (count(*) - count(*) FILTER (WHERE is_sla_overdue_flag)) / count(*), 2) AS DECIMAL(10,2)) AS sla_compliance_pct,
  CAST(round(avg(time_to_disposition_days), 1) AS DECIMAL(10,1)) AS avg_days_to_disposition
FROM fact_alert_rows WHERE disposition_date <= DATE '2026-06-30'
GROUP BY 1, 2
