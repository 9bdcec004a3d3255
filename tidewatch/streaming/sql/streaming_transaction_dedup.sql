-- needs: bronze_transactions
-- Latest-arriving version per transaction ID.
SELECT transaction_id, account_id, counterparty_id, counterparty_name, counterparty_country, amount, currency, channel,
  direction, transaction_timestamp, source_system, load_timestamp
FROM bronze_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY
  CASE WHEN regexp_matches(load_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(load_timestamp AS TIMESTAMP) END IS NULL DESC,
  CASE WHEN regexp_matches(load_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(load_timestamp AS TIMESTAMP) END DESC NULLS LAST,
  account_id DESC NULLS LAST, counterparty_id DESC NULLS LAST, counterparty_name DESC NULLS LAST,
  counterparty_country DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST,
  direction DESC NULLS LAST, transaction_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, load_timestamp DESC NULLS LAST) = 1
