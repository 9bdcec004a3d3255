-- needs: fact_alert_rows, dim_rule, alerts
-- Per rule: volume, false-positive and SAR rates, mean score and days.
SELECT r.rule_id, r.rule_name, r.rule_type, CAST(count(*) AS BIGINT) AS alert_count,
  CAST(round(100.0 * count(*) FILTER (WHERE NOT f.alert_to_sar_flag AND tp.alert_id IS NULL) / count(*), 2) AS DECIMAL(10,2)) AS false_positive_rate_pct,
  CAST(round(100.0 * count(*) FILTER (WHERE f.alert_to_sar_flag) / count(*), 2) AS DECIMAL(10,2)) AS sar_conversion_rate_pct,
  CAST(round(avg(f.risk_score), 1) AS DECIMAL(10,1)) AS avg_risk_score,
  CAST(round(avg(f.time_to_disposition_days), 1) AS DECIMAL(10,1)) AS avg_time_to_disposition_days
FROM fact_alert_rows f JOIN dim_rule r ON r.rule_id = f.rule_id
LEFT JOIN (SELECT DISTINCT alert_id FROM alerts WHERE disposition = 'true_positive') tp ON tp.alert_id = f.alert_key
GROUP BY r.rule_id, r.rule_name, r.rule_type
