-- Every version of every transaction, corrections included, null tokens as NULL, with its amount and time.
SELECT *,
  CAST(round(CASE WHEN regexp_matches(amount, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(amount AS DECIMAL(38,18)) END, 2) AS DECIMAL(18,2)) AS amount_usd,
  CASE WHEN regexp_matches(transaction_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
       THEN TRY_CAST(replace(transaction_timestamp, 'T', ' ') AS TIMESTAMP) END AS txn_time
FROM (
  SELECT CASE WHEN transaction_id NOT IN ('', 'N/A', 'NULL') THEN transaction_id END AS transaction_id,
    CASE WHEN account_id NOT IN ('', 'N/A', 'NULL') THEN account_id END AS account_id,
    CASE WHEN counterparty_id NOT IN ('', 'N/A', 'NULL') THEN counterparty_id END AS counterparty_id,
    CASE WHEN counterparty_name NOT IN ('', 'N/A', 'NULL') THEN counterparty_name END AS counterparty_name,
    CASE WHEN counterparty_country NOT IN ('', 'N/A', 'NULL') THEN counterparty_country END AS counterparty_country,
    CASE WHEN amount NOT IN ('', 'N/A', 'NULL') THEN amount END AS amount,
    CASE WHEN currency NOT IN ('', 'N/A', 'NULL') THEN currency END AS currency,
    CASE WHEN channel NOT IN ('', 'N/A', 'NULL') THEN channel END AS channel,
    CASE WHEN direction NOT IN ('', 'N/A', 'NULL') THEN direction END AS direction,
    CASE WHEN transaction_timestamp NOT IN ('', 'N/A', 'NULL') THEN transaction_timestamp END AS transaction_timestamp,
    CASE WHEN source_system NOT IN ('', 'N/A', 'NULL') THEN source_system END AS source_system,
    CASE WHEN load_timestamp NOT IN ('', 'N/A', 'NULL') THEN load_timestamp END AS load_timestamp
  FROM (SELECT * FROM raw_transactions UNION ALL BY NAME SELECT * FROM raw_correction) v
) t
