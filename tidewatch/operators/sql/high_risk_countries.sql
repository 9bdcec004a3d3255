-- needs: silver_watchlist
-- Every distinct standardized country on the sanctions list.
SELECT DISTINCT country_standardized AS country FROM silver_watchlist WHERE country_standardized IS NOT NULL
