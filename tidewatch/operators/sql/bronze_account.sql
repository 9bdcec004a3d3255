-- Raw account feed with null tokens as NULL, columns in feed order.
SELECT
  CASE WHEN account_id IN ('', 'N/A', 'NULL') THEN NULL ELSE account_id END AS account_id,
  CASE WHEN customer_id IN ('', 'N/A', 'NULL') THEN NULL ELSE customer_id END AS customer_id,
  CASE WHEN account_type IN ('', 'N/A', 'NULL') THEN NULL ELSE account_type END AS account_type,
  CASE WHEN open_date IN ('', 'N/A', 'NULL') THEN NULL ELSE open_date END AS open_date,
  CASE WHEN status IN ('', 'N/A', 'NULL') THEN NULL ELSE status END AS status,
  CASE WHEN source_system IN ('', 'N/A', 'NULL') THEN NULL ELSE source_system END AS source_system,
  CASE WHEN load_timestamp IN ('', 'N/A', 'NULL') THEN NULL ELSE load_timestamp END AS load_timestamp
FROM raw_account
