-- needs: bronze_watchlist
-- Standardized sanctions list rows.
SELECT
  watchlist_id,
  upper(trim(entity_name)) AS entity_name_standardized,
  lower(trim(entity_type)) AS entity_type,
  CASE WHEN upper(trim(country)) IN ('UK', 'ENGLAND', 'BRITAIN', 'UNITED KINGDOM') THEN 'UK'
       WHEN upper(trim(country)) IN ('US', 'USA', 'U.S.A.', 'UNITED STATES') THEN 'US'
       ELSE array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS country_standardized,
  trim(program) AS program,
  CASE WHEN regexp_matches(list_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(list_date AS DATE) END AS list_date
FROM bronze_watchlist
