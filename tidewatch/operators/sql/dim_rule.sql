-- needs: bronze_rule
-- Rule dimension (first load).
SELECT ('0x' || substr(md5(rule_id), 1, 15))::BIGINT AS rule_key, rule_id, rule_name, rule_type, threshold_params
FROM bronze_rule
