-- needs: bronze_customer
-- One typed row per raw customer row, with its letters-only name key.
SELECT
  customer_id,
  trim(full_name) AS full_name,
  regexp_replace(upper(full_name), '[^A-Z]', '', 'g') AS name_key,
  dob_parsed AS dob,
  (dob IS NOT NULL AND dob_parsed IS NULL) AS is_dob_unparseable,
  trim(ssn_id_number) AS ssn_id_number,
  trim(country) AS country_raw,
  trim(occupation_business_type) AS occupation_business_type,
  pep_parsed AS pep_flag,
  (pep_flag IS NOT NULL AND pep_parsed IS NULL) AS is_pep_flag_unparseable,
  trim(risk_rating) AS risk_rating,
  CASE WHEN regexp_matches(onboarding_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(onboarding_date AS DATE) END AS onboarding_date,
  CASE WHEN regexp_matches(kyc_review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(kyc_review_date AS DATE) END AS kyc_review_date
FROM (
  SELECT *,
    coalesce(
      CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dob AS DATE) END,
      CASE WHEN regexp_matches(dob, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(TRY_STRPTIME(dob, '%m/%d/%Y') AS DATE) END
    ) AS dob_parsed,
    CASE WHEN lower(pep_flag) IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE
         WHEN lower(pep_flag) IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS pep_parsed
  FROM bronze_customer
) c
