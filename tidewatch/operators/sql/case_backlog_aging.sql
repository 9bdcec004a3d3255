-- needs: clean_cases
-- Open cases at 2026-06-30 by rule and age band.
SELECT rule_id,
  CASE WHEN DATE '2026-06-30' - opened_date <= 30 THEN '0-30' WHEN DATE '2026-06-30' - opened_date <= 60 THEN '31-60'
       WHEN DATE '2026-06-30' - opened_date <= 90 THEN '61-90' ELSE '>90' END AS age_band,
  CAST(count(DISTINCT case_id) AS BIGINT) AS open_cases, min(opened_at) AS oldest_opened_at
FROM clean_cases WHERE disposition IS NULL AND opened_date <= DATE '2026-06-30'
GROUP BY 1, 2
