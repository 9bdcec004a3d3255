-- needs: silver_transactions, high_risk_countries, silver_watchlist
-- Counterparty countries with region and risk flags (first load).
SELECT ('0x' || substr(md5(coalesce(g.country, chr(1))), 1, 15))::BIGINT AS geo_key,
  g.country,
  CASE WHEN g.country IN ('United States', 'US', 'Canada', 'Mexico') THEN 'North America'
       WHEN g.country IN ('Brazil', 'Venezuela') THEN 'South America'
       WHEN g.country IN ('United Kingdom', 'UK', 'France', 'Germany', 'Netherlands', 'Russia') THEN 'Europe'
       WHEN g.country IN ('Iran', 'Syria', 'Yemen', 'UAE', 'Uae') THEN 'Middle East'
       WHEN g.country IN ('India', 'Pakistan', 'Afghanistan', 'Myanmar', 'Japan', 'Singapore', 'North Korea') THEN 'Asia'
       WHEN g.country IN ('Nigeria') THEN 'Africa'
       WHEN g.country IN ('Australia') THEN 'Oceania'
       ELSE 'Unmapped' END AS region,
  h.country IS NOT NULL AS is_high_risk_country,
  g.country IN (SELECT country_standardized FROM silver_watchlist WHERE country_standardized IS NOT NULL) IS TRUE AS is_sanctioned_country
FROM (SELECT DISTINCT counterparty_country_standardized AS country FROM silver_transactions) g
LEFT JOIN high_risk_countries h ON h.country = g.country
