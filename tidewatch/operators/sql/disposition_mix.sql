-- needs: alerts
-- Count and share of alerts per disposition.
SELECT disposition, CAST(count(*) AS BIGINT) AS alert_count,
  CAST(round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS DECIMAL(10,1)) AS pct
FROM alerts GROUP BY disposition
