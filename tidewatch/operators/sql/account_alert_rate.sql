-- needs: dim_account, fact_alert_rows
-- Share of accounts with an alert per new-account flag; the NULL group never matches.
SELECT t.is_new_account_flag, CAST(t.total_accounts AS BIGINT) AS total_accounts,
  CAST(coalesce(x.alerted, 0) AS BIGINT) AS alerted_accounts,
  CAST(round(CAST(coalesce(x.alerted, 0) AS DOUBLE) / t.total_accounts, 4) AS DECIMAL(10,4)) AS new_account_alert_rate
FROM (SELECT is_new_account_flag, count(DISTINCT account_id) AS total_accounts FROM dim_account GROUP BY 1) t
LEFT JOIN (SELECT a.is_new_account_flag, count(DISTINCT a.account_id) AS alerted
           FROM dim_account a WHERE a.account_id IN (SELECT account_id FROM fact_alert_rows) GROUP BY 1) x
  ON x.is_new_account_flag = t.is_new_account_flag
