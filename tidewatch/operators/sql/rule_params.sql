-- needs: bronze_rule
-- Typed thresholds of each rule, read only for the keys its type uses.
SELECT
  rule_id, rule_type,
  CASE WHEN rule_type IN ('structuring', 'rapid_movement', 'high_risk_country', 'ctr_threshold')
       THEN CAST(json_extract_string(threshold_params, '$.min_amt') AS DECIMAL(18,2)) END AS min_amt,
  CASE WHEN rule_type = 'structuring' THEN CAST(json_extract_string(threshold_params, '$.max_amt') AS DECIMAL(18,2)) END AS max_amt,
  CASE WHEN rule_type = 'structuring' THEN CAST(json_extract_string(threshold_params, '$.window_hrs') AS INTEGER) END AS window_hrs,
  CASE WHEN rule_type = 'structuring' THEN CAST(json_extract_string(threshold_params, '$.min_count') AS INTEGER) END AS min_count,
  CASE WHEN rule_type = 'rapid_movement' THEN CAST(json_extract_string(threshold_params, '$.window_days') AS INTEGER) END AS window_days,
  CASE WHEN rule_type = 'rapid_movement' THEN CAST(json_extract_string(threshold_params, '$.min_pct_outbound') AS DECIMAL(9,4)) END AS min_pct_outbound
FROM bronze_rule
