-- needs: geo_risk_summary
-- Per region roll-up of the country summary.
SELECT region, CAST(count(*) AS BIGINT) AS country_count,
  CAST(count(*) FILTER (WHERE is_high_risk_country) AS BIGINT) AS high_risk_country_count,
  CAST(sum(transaction_count) AS BIGINT) AS transaction_count, CAST(sum(alert_count) AS BIGINT) AS alert_count,
  CAST(round(100.0 * sum(alert_count) / nullif(sum(transaction_count), 0), 2) AS DECIMAL(10,2)) AS alerts_per_100_txn
FROM geo_risk_summary GROUP BY region
