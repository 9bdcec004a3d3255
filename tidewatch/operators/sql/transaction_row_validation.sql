-- needs: bronze_transactions, silver_accounts
-- Raw transaction rows failing at least one rule, with the failed rule names in order.
SELECT transaction_id, account_id, load_timestamp, reasons FROM (
  SELECT r.transaction_id, r.account_id, r.load_timestamp,
    concat_ws(';',
      CASE WHEN r.amount IS NOT NULL AND amt IS NULL THEN 'amount_unparseable' END,
      CASE WHEN r.amount IS NULL THEN 'amount_missing' END,
      CASE WHEN amt < 0 THEN 'amount_negative' END,
      CASE WHEN r.transaction_timestamp IS NOT NULL AND ts IS NULL THEN 'timestamp_unparseable' END,
      CASE WHEN r.transaction_timestamp IS NULL THEN 'timestamp_missing' END,
      CASE WHEN coalesce(upper(trim(r.channel)) IN ('ACH', 'CARD', 'CASH', 'WIRE'), FALSE) THEN NULL ELSE 'channel_unknown' END,
      CASE WHEN coalesce(lower(trim(r.direction)) IN ('credit', 'debit'), FALSE) THEN NULL ELSE 'direction_unknown' END,
      CASE WHEN r.account_id IN (SELECT account_id FROM silver_accounts) THEN NULL ELSE 'account_unknown' END) AS reasons
  FROM (SELECT *,
          CAST(round(CASE WHEN regexp_matches(amount, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(amount AS DECIMAL(38,18)) END, 2) AS DECIMAL(18,2)) AS amt,
          CASE WHEN regexp_matches(transaction_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
               THEN TRY_CAST(replace(transaction_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
        FROM bronze_transactions) r
) v WHERE reasons <> ''
