-- needs: bronze_account, customer_entity_map
-- Accounts of known customers with parsed open date, age and new-account flag.
SELECT
  a.account_id,
  m.customer_id_resolved,
  lower(trim(a.account_type)) AS account_type,
  od AS open_date,
  (a.open_date IS NOT NULL AND od IS NULL) AS is_open_date_unparseable,
  CAST(DATE '2026-06-30' - od AS INTEGER) AS account_age_days,
  (DATE '2026-06-30' - od) < 90 AS is_new_account_flag,
  lower(trim(a.status)) AS status
FROM (SELECT *, CASE WHEN regexp_matches(open_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(open_date AS DATE) END AS od
      FROM bronze_account) a
JOIN customer_entity_map m ON a.customer_id = m.customer_id
