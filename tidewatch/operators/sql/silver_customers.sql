-- needs: customer_typed, customer_entity_map
-- One row per resolved customer entity.
SELECT
  customer_id_resolved,
  customer_id_raw_list,
  full_name_standardized,
  dob,
  is_dob_unparseable,
  CAST(2026 - year(dob) AS INTEGER) AS age_years,
  ssn_id_number,
  coalesce(regexp_matches(ssn_id_number, '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'), FALSE) AS is_id_format_valid,
  CASE WHEN upper(trim(country_min)) IN ('UK', 'ENGLAND', 'BRITAIN', 'UNITED KINGDOM') THEN 'UK'
       WHEN upper(trim(country_min)) IN ('US', 'USA', 'U.S.A.', 'UNITED STATES') THEN 'US'
       ELSE array_to_string(list_transform(string_split(lower(trim(country_min)), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS country_standardized,
  occupation_business_type,
  occupation_business_type IS NULL AS is_business_type_missing,
  pep_flag,
  is_pep_flag_unparseable,
  risk_rating,
  onboarding_date,
  kyc_review_date
FROM (
  SELECT m.customer_id_resolved,
    array_to_string(list_sort(list_distinct(list(t.customer_id))), ';') AS customer_id_raw_list,
    min(t.full_name) AS full_name_standardized,
    min(t.dob) AS dob,
    bool_or(t.is_dob_unparseable) AS is_dob_unparseable,
    min(t.ssn_id_number) AS ssn_id_number,
    min(t.country_raw) AS country_min,
    min(t.occupation_business_type) AS occupation_business_type,
    bool_or(t.pep_flag) AS pep_flag,
    bool_or(t.is_pep_flag_unparseable) AS is_pep_flag_unparseable,
    min(t.risk_rating) AS risk_rating,
    min(t.onboarding_date) AS onboarding_date,
    min(t.kyc_review_date) AS kyc_review_date
  FROM customer_typed t JOIN (SELECT DISTINCT customer_id, customer_id_resolved FROM customer_entity_map) m
    ON t.customer_id = m.customer_id
  GROUP BY m.customer_id_resolved
) g
