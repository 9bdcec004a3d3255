-- needs: bronze_transactions, typed_transactions
-- Per load day: rows, rows more than a day late, unparseable event times, largest lag.
SELECT load_date, CAST(count(*) AS BIGINT) AS rows_loaded,
  CAST(count(*) FILTER (WHERE load_date - event_date > 1) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) AS unparseable_event_rows,
  CAST(max(load_date - event_date) AS INTEGER) AS max_lag_days
FROM (
  SELECT CAST(CASE WHEN regexp_matches(load_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN TRY_CAST(load_timestamp AS TIMESTAMP) END AS DATE) AS load_date,
    CAST(CASE WHEN regexp_matches(transaction_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
         THEN TRY_CAST(replace(transaction_timestamp, 'T', ' ') AS TIMESTAMP) END AS DATE) AS event_date
  FROM bronze_transactions
) r WHERE load_date IS NOT NULL
GROUP BY load_date
