-- Raw rule configuration with null tokens as NULL, columns in feed order.
SELECT
  CASE WHEN rule_id IN ('', 'N/A', 'NULL') THEN NULL ELSE rule_id END AS rule_id,
  CASE WHEN rule_name IN ('', 'N/A', 'NULL') THEN NULL ELSE rule_name END AS rule_name,
  CASE WHEN rule_type IN ('', 'N/A', 'NULL') THEN NULL ELSE rule_type END AS rule_type,
  CASE WHEN threshold_params IN ('', 'N/A', 'NULL') THEN NULL ELSE threshold_params END AS threshold_params,
  CASE WHEN effective_date IN ('', 'N/A', 'NULL') THEN NULL ELSE effective_date END AS effective_date
FROM raw_rule
