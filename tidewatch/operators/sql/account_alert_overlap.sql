-- needs: alert_candidates
-- Accounts alerted by at least two distinct rules.
SELECT account_id, CAST(count(DISTINCT rule_id) AS BIGINT) AS rule_count,
  array_to_string(list_sort(list_distinct(list(rule_id))), ';') AS rules,
  CAST(count(*) AS BIGINT) AS alert_count, max(risk_score) AS max_risk_score,
  min(alert_date) AS first_alert_date, max(alert_date) AS last_alert_date
FROM alert_candidates GROUP BY account_id HAVING count(DISTINCT rule_id) >= 2
