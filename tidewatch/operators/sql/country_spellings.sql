-- needs: bronze_customer, bronze_transactions, bronze_watchlist
-- Each distinct raw country spelling across the three feeds, its standard form and row count.
SELECT raw_value,
  CASE WHEN upper(trim(raw_value)) IN ('UK', 'ENGLAND', 'BRITAIN', 'UNITED KINGDOM') THEN 'UK'
       WHEN upper(trim(raw_value)) IN ('US', 'USA', 'U.S.A.', 'UNITED STATES') THEN 'US'
       ELSE array_to_string(list_transform(string_split(lower(trim(raw_value)), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS standardized,
  CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT country AS raw_value FROM bronze_customer
      UNION ALL SELECT counterparty_country FROM bronze_transactions
      UNION ALL SELECT country FROM bronze_watchlist) v
WHERE raw_value IS NOT NULL
GROUP BY raw_value
