-- needs: typed_transactions, high_risk_countries
-- Silver transactions: date, trailing 7-day sum and count, day gap and high-risk flag.
SELECT
  t.transaction_id, t.account_id, t.counterparty_id, t.counterparty_name, t.counterparty_country_standardized,
  t.amount_usd, t.is_amount_unparseable, t.channel, t.direction, t.transaction_timestamp, t.is_txn_timestamp_unparseable,
  CAST(t.transaction_timestamp AS DATE) AS transaction_date,
  CAST(coalesce(sum(t.amount_usd) OVER w7, 0) AS DECIMAL(28,2)) AS rolling_7day_txn_sum,
  CAST(count(*) OVER w7 AS BIGINT) AS txn_count_velocity_7day,
  CAST(CASE WHEN t.transaction_timestamp IS NULL THEN NULL
            ELSE CAST(t.transaction_timestamp AS DATE) - CAST(lag(t.transaction_timestamp) OVER wl AS DATE) END AS INTEGER) AS days_since_last_txn,
  h.country IS NOT NULL AS is_high_risk_counterparty_country
FROM typed_transactions t
LEFT JOIN high_risk_countries h ON t.counterparty_country_standardized = h.country
WINDOW w7 AS (PARTITION BY t.account_id ORDER BY t.transaction_timestamp RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW),
       wl AS (PARTITION BY t.account_id ORDER BY t.transaction_timestamp ASC NULLS LAST, t.transaction_id ASC NULLS LAST,
         t.amount_usd ASC NULLS LAST, t.counterparty_id ASC NULLS LAST, t.counterparty_name ASC NULLS LAST,
         t.counterparty_country_standardized ASC NULLS LAST, t.channel ASC NULLS LAST, t.direction ASC NULLS LAST)
