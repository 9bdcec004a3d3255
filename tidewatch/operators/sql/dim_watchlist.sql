-- needs: silver_watchlist, dim_geography
-- Listed entities whose country has a geography row (first load).
SELECT ('0x' || substr(md5(coalesce(w.entity_name_standardized, chr(1)) || '|' || coalesce(w.country_standardized, chr(1))
          || '|' || coalesce(w.program, chr(1)) || '|' ||
          CAST(row_number() OVER (PARTITION BY w.entity_name_standardized, w.country_standardized, w.program ORDER BY w.watchlist_id) AS VARCHAR)),
          1, 15))::BIGINT AS watchlist_key,
  w.entity_name_standardized, w.country_standardized AS country, g.geo_key, w.program
FROM silver_watchlist w JOIN dim_geography g ON g.country = w.country_standardized
