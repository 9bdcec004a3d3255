-- Raw transaction feed with null tokens as NULL, columns in feed order.
SELECT
  CASE WHEN transaction_id IN ('', 'N/A', 'NULL') THEN NULL ELSE transaction_id END AS transaction_id,
  CASE WHEN account_id IN ('', 'N/A', 'NULL') THEN NULL ELSE account_id END AS account_id,
  CASE WHEN counterparty_id IN ('', 'N/A', 'NULL') THEN NULL ELSE counterparty_id END AS counterparty_id,
  CASE WHEN counterparty_name IN ('', 'N/A', 'NULL') THEN NULL ELSE counterparty_name END AS counterparty_name,
  CASE WHEN counterparty_country IN ('', 'N/A', 'NULL') THEN NULL ELSE counterparty_country END AS counterparty_country,
  CASE WHEN amount IN ('', 'N/A', 'NULL') THEN NULL ELSE amount END AS amount,
  CASE WHEN currency IN ('', 'N/A', 'NULL') THEN NULL ELSE currency END AS currency,
  CASE WHEN channel IN ('', 'N/A', 'NULL') THEN NULL ELSE channel END AS channel,
  CASE WHEN direction IN ('', 'N/A', 'NULL') THEN NULL ELSE direction END AS direction,
  CASE WHEN transaction_timestamp IN ('', 'N/A', 'NULL') THEN NULL ELSE transaction_timestamp END AS transaction_timestamp,
  CASE WHEN source_system IN ('', 'N/A', 'NULL') THEN NULL ELSE source_system END AS source_system,
  CASE WHEN load_timestamp IN ('', 'N/A', 'NULL') THEN NULL ELSE load_timestamp END AS load_timestamp
FROM raw_transactions
