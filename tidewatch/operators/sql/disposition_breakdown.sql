-- needs: fact_alert_rows, dim_rule
-- Alerts and SARs per rule name.
SELECT r.rule_name, CAST(count(*) AS BIGINT) AS alert_count, CAST(count(*) FILTER (WHERE f.alert_to_sar_flag) AS BIGINT) AS sar_count
FROM fact_alert_rows f JOIN dim_rule r ON r.rule_id = f.rule_id
GROUP BY r.rule_name
