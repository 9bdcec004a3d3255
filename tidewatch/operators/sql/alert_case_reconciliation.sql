-- needs: alert_candidates
-- Generated alerts against case outcomes, per rule.
SELECT coalesce(a.rule_id, c.rule_id) AS rule_id,
  CAST(count(a.rule_id) AS BIGINT) AS alert_count,
  CAST(count(*) FILTER (WHERE a.rule_id IS NOT NULL AND c.rule_id IS NOT NULL) AS BIGINT) AS matched_count,
  CAST(count(*) FILTER (WHERE a.rule_id IS NOT NULL AND c.rule_id IS NULL) AS BIGINT) AS alerts_without_case,
  CAST(count(*) FILTER (WHERE a.rule_id IS NULL AND c.rule_id IS NOT NULL) AS BIGINT) AS cases_without_alert
FROM (SELECT DISTINCT rule_id, transaction_id FROM alert_candidates) a
FULL JOIN (SELECT DISTINCT rule_id, transaction_id FROM case_outcomes) c
  ON a.rule_id = c.rule_id AND a.transaction_id = c.transaction_id
GROUP BY 1
