-- needs: bronze_rule
-- Severity weight of each rule by type.
SELECT rule_id, rule_type,
  CAST(CASE rule_type WHEN 'structuring' THEN 40 WHEN 'rapid_movement' THEN 35 WHEN 'high_risk_country' THEN 20
       WHEN 'ctr_threshold' THEN 15 ELSE 10 END AS INTEGER) AS rule_severity
FROM bronze_rule
