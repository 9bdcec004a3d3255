-- needs: fact_transactions, fact_alert_rows, dim_date
-- Monthly funnel over the whole calendar.
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
  CAST(sum(coalesce(t.n, 0)) AS BIGINT) AS transaction_count,
  CAST(sum(coalesce(a.n, 0)) AS BIGINT) AS alert_count,
  CAST(sum(coalesce(a.s, 0)) AS BIGINT) AS sar_count,
  CAST(round(100.0 * sum(coalesce(a.s, 0)) / nullif(sum(coalesce(a.n, 0)), 0), 2) AS DECIMAL(10,2)) AS alert_to_sar_conversion_pct,
  CAST(round(sum(coalesce(t.n, 0)) / nullif(sum(coalesce(a.n, 0)), 0), 0) AS DECIMAL(20,0)) AS transaction_to_alert_ratio
FROM dim_date d
LEFT JOIN (SELECT date_key, count(*) AS n FROM fact_transactions GROUP BY date_key) t ON t.date_key = d.date_key
LEFT JOIN (SELECT CAST(strftime(alert_date, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS n,
                  count(*) FILTER (WHERE alert_to_sar_flag) AS s FROM fact_alert_rows GROUP BY 1) a ON a.date_key = d.date_key
GROUP BY d.year, d.month
