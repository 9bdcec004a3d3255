-- needs: clean_cases
-- Closures per investigator and closing month.
SELECT investigator_id, CAST(date_trunc('month', disposition_date) AS DATE) AS month_start,
  CAST(count(DISTINCT case_id) AS BIGINT) AS closed_count,
  CAST(count(DISTINCT case_id) FILTER (WHERE disposition_date - opened_date > 30) AS BIGINT) AS overdue_count,
  CAST(count(DISTINCT case_id) FILTER (WHERE disposition = 'sar_filed') AS BIGINT) AS sar_count,
  CAST(count(DISTINCT case_id) FILTER (WHERE disposition_date < opened_date) AS BIGINT) AS inconsistent_count
FROM clean_cases WHERE disposition IS NOT NULL GROUP BY 1, 2
