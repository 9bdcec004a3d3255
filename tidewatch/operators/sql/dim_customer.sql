-- needs: silver_customers, customer_base_risk
-- Customer dimension (first load): one current version per resolved customer.
SELECT ('0x' || substr(md5(c.customer_id_resolved || '|1'), 1, 15))::BIGINT AS customer_key,
  c.customer_id_resolved AS customer_id, c.risk_rating, c.pep_flag, c.country_standardized,
  c.occupation_business_type AS business_type,
  CAST(b.customer_base_risk_score AS DECIMAL(5,2)) AS customer_base_risk_score,
  DATE '2026-06-30' AS effective_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM silver_customers c LEFT JOIN customer_base_risk b ON b.customer_id_resolved = c.customer_id_resolved
