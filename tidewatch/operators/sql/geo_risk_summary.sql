-- needs: fact_transactions, fact_alert_rows, dim_geography
-- Per geography row: transactions, alerts and alerts per 100 transactions.
SELECT g.country, g.region, g.is_high_risk_country, g.is_sanctioned_country,
  CAST(coalesce(t.n, 0) AS BIGINT) AS transaction_count, CAST(coalesce(a.n, 0) AS BIGINT) AS alert_count,
  CAST(round(100.0 * coalesce(a.n, 0) / nullif(coalesce(t.n, 0), 0), 2) AS DECIMAL(10,2)) AS alerts_per_100_txn
FROM dim_geography g
LEFT JOIN (SELECT country, count(*) AS n FROM fact_transactions GROUP BY country) t ON t.country = g.country
LEFT JOIN (SELECT country, count(*) AS n FROM fact_alert_rows WHERE country IS NOT NULL GROUP BY country) a ON a.country = g.country
