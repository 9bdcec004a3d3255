-- needs: dim_account, fact_alert_rows
-- Alerts per 100 accounts, new versus tenured.
SELECT a.is_new_account_flag, CAST(count(DISTINCT a.account_id) AS BIGINT) AS account_count,
  CAST(count(DISTINCT f.alert_key) AS BIGINT) AS alert_count,
  CAST(round(100.0 * count(DISTINCT f.alert_key) / count(DISTINCT a.account_id), 2) AS DECIMAL(10,2)) AS alerts_per_100_accounts
FROM dim_account a LEFT JOIN fact_alert_rows f ON f.account_id = a.account_id
GROUP BY a.is_new_account_flag
