-- needs: silver_customers, silver_accounts, high_risk_countries
-- Inherent risk score per resolved customer.
SELECT c.customer_id_resolved,
  CAST((CASE WHEN c.risk_rating = 'High' THEN 30 WHEN c.risk_rating = 'Medium' THEN 15 ELSE 0 END)
     + (CASE WHEN c.pep_flag THEN 25 ELSE 0 END)
     + (CASE WHEN h.country IS NOT NULL THEN 20 ELSE 0 END)
     + (CASE WHEN lower(c.occupation_business_type) LIKE '%restaurant%' OR lower(c.occupation_business_type) LIKE '%cash%'
              OR lower(c.occupation_business_type) LIKE '%retail%' THEN 15 ELSE 0 END)
     + (CASE WHEN n.cid IS NOT NULL THEN 10 ELSE 0 END) AS INTEGER) AS customer_base_risk_score
FROM silver_customers c
LEFT JOIN high_risk_countries h ON c.country_standardized = h.country
LEFT JOIN (SELECT DISTINCT customer_id_resolved AS cid FROM silver_accounts WHERE is_new_account_flag) n
  ON n.cid = c.customer_id_resolved
