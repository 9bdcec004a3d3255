-- needs: silver_transactions, silver_watchlist
-- Distinct counterparty names within 0.85 edit-distance similarity of a listed name (all pairs compared).
SELECT n.k AS counterparty_name_key, w.k AS entity_name_key,
  CAST(round(1 - levenshtein(n.k, w.k) / greatest(length(n.k), length(w.k)), 4) AS DOUBLE) AS similarity,
  n.txn_count, n.account_count
FROM (SELECT regexp_replace(upper(counterparty_name), '[^A-Z0-9]', '', 'g') AS k, CAST(count(*) AS BIGINT) AS txn_count,
             CAST(count(DISTINCT account_id) AS BIGINT) AS account_count
      FROM silver_transactions GROUP BY 1) n
CROSS JOIN (SELECT DISTINCT regexp_replace(upper(entity_name_standardized), '[^A-Z0-9]', '', 'g') AS k FROM silver_watchlist) w
WHERE n.k <> '' AND w.k <> '' AND round(1 - levenshtein(n.k, w.k) / greatest(length(n.k), length(w.k)), 4) >= 0.85
