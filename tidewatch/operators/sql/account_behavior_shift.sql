-- needs: account_monthly_activity
-- Account-months whose debit total departs from the account's earlier months.
SELECT account_id, month_start, debit_amount, baseline_mean, baseline_sd,
  CASE WHEN baseline_sd <> 0 THEN (CAST(debit_amount AS DOUBLE) - baseline_mean) / baseline_sd END AS z_score,
  CASE WHEN baseline_sd <> 0 THEN (CAST(debit_amount AS DOUBLE) - baseline_mean) / baseline_sd END >= 3 AS is_shift
FROM (
  SELECT account_id, month_start, debit_amount,
    count(*) OVER w AS n, avg(CAST(debit_amount AS DOUBLE)) OVER w AS baseline_mean,
    stddev_pop(CAST(debit_amount AS DOUBLE)) OVER w AS baseline_sd
  FROM account_monthly_activity
  WINDOW w AS (PARTITION BY account_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) s WHERE n >= 3
