-- needs: clean_cases
-- Case outcomes per rule and opening month.
SELECT rule_id, CAST(date_trunc('month', opened_date) AS DATE) AS month_start,
  CAST(count(DISTINCT case_id) AS BIGINT) AS case_count,
  CAST(count(DISTINCT case_id) FILTER (WHERE disposition IS NULL) AS BIGINT) AS open_count,
  CAST(count(DISTINCT case_id) FILTER (WHERE disposition = 'sar_filed') AS BIGINT) AS sar_count,
  CAST(count(DISTINCT case_id) FILTER (WHERE disposition = 'true_positive') AS BIGINT) AS true_positive_count,
  CAST(count(DISTINCT case_id) FILTER (WHERE disposition = 'false_positive') AS BIGINT) AS false_positive_count,
  CAST(round(100.0 * count(DISTINCT case_id) FILTER (WHERE disposition = 'sar_filed')
       / nullif(count(DISTINCT case_id) FILTER (WHERE disposition IS NOT NULL), 0), 2) AS DECIMAL(10,2)) AS sar_rate_pct,
  CAST(round(avg(disposition_date - opened_date) FILTER (WHERE disposition IS NOT NULL), 1) AS DECIMAL(10,1)) AS avg_days_to_close
FROM clean_cases GROUP BY 1, 2
