-- Raw sanctions list with null tokens as NULL, columns in feed order.
SELECT
  CASE WHEN watchlist_id IN ('', 'N/A', 'NULL') THEN NULL ELSE watchlist_id END AS watchlist_id,
  CASE WHEN entity_name IN ('', 'N/A', 'NULL') THEN NULL ELSE entity_name END AS entity_name,
  CASE WHEN entity_type IN ('', 'N/A', 'NULL') THEN NULL ELSE entity_type END AS entity_type,
  CASE WHEN country IN ('', 'N/A', 'NULL') THEN NULL ELSE country END AS country,
  CASE WHEN program IN ('', 'N/A', 'NULL') THEN NULL ELSE program END AS program,
  CASE WHEN list_date IN ('', 'N/A', 'NULL') THEN NULL ELSE list_date END AS list_date
FROM raw_watchlist
