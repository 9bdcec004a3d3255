-- needs: bronze_transactions
-- Typed transactions with unparseable flags.
SELECT
  transaction_id,
  account_id,
  counterparty_id,
  trim(counterparty_name) AS counterparty_name,
  CASE WHEN upper(trim(counterparty_country)) IN ('UK', 'ENGLAND', 'BRITAIN', 'UNITED KINGDOM') THEN 'UK'
       WHEN upper(trim(counterparty_country)) IN ('US', 'USA', 'U.S.A.', 'UNITED STATES') THEN 'US'
       ELSE array_to_string(list_transform(string_split(lower(trim(counterparty_country)), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS counterparty_country_standardized,
  amt AS amount_usd,
  (amount IS NOT NULL AND amt IS NULL) AS is_amount_unparseable,
  upper(trim(channel)) AS channel,
  lower(trim(direction)) AS direction,
  ts AS transaction_timestamp,
  (transaction_timestamp IS NOT NULL AND ts IS NULL) AS is_txn_timestamp_unparseable
FROM (
  SELECT *,
    CAST(round(CASE WHEN regexp_matches(amount, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(amount AS DECIMAL(38,18)) END, 2) AS DECIMAL(18,2)) AS amt,
    CASE WHEN regexp_matches(transaction_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
         THEN TRY_CAST(replace(transaction_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM bronze_transactions
) t
