-- Raw customer feed with null tokens as NULL, columns in feed order.
SELECT
  CASE WHEN customer_id IN ('', 'N/A', 'NULL') THEN NULL ELSE customer_id END AS customer_id,
  CASE WHEN full_name IN ('', 'N/A', 'NULL') THEN NULL ELSE full_name END AS full_name,
  CASE WHEN dob IN ('', 'N/A', 'NULL') THEN NULL ELSE dob END AS dob,
  CASE WHEN ssn_id_number IN ('', 'N/A', 'NULL') THEN NULL ELSE ssn_id_number END AS ssn_id_number,
  CASE WHEN country IN ('', 'N/A', 'NULL') THEN NULL ELSE country END AS country,
  CASE WHEN occupation_business_type IN ('', 'N/A', 'NULL') THEN NULL ELSE occupation_business_type END AS occupation_business_type,
  CASE WHEN pep_flag IN ('', 'N/A', 'NULL') THEN NULL ELSE pep_flag END AS pep_flag,
  CASE WHEN risk_rating IN ('', 'N/A', 'NULL') THEN NULL ELSE risk_rating END AS risk_rating,
  CASE WHEN onboarding_date IN ('', 'N/A', 'NULL') THEN NULL ELSE onboarding_date END AS onboarding_date,
  CASE WHEN kyc_review_date IN ('', 'N/A', 'NULL') THEN NULL ELSE kyc_review_date END AS kyc_review_date,
  CASE WHEN source_system IN ('', 'N/A', 'NULL') THEN NULL ELSE source_system END AS source_system,
  CASE WHEN load_timestamp IN ('', 'N/A', 'NULL') THEN NULL ELSE load_timestamp END AS load_timestamp
FROM raw_customer
