-- needs: fact_alert_rows
-- Alert fact.
SELECT alert_key, account_id, rule_id, alert_date, disposition_date, country, risk_score, alert_to_sar_flag,
  is_sla_overdue_flag, time_to_disposition_days
FROM fact_alert_rows
