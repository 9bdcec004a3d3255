-- needs: alerts, dim_account, dim_rule, dim_date, silver_transactions, dim_geography
-- Alert fact rows with their disposition: account, rule and both dates resolve; geography through the transaction.
SELECT al.alert_id AS alert_key, al.account_id, al.rule_id, al.alert_date, al.disposition_date, g.country,
  al.risk_score, al.disposition = 'sar_filed' AS alert_to_sar_flag,
  (al.disposition_date - al.alert_date) > 30 AS is_sla_overdue_flag,
  CAST(al.disposition_date - al.alert_date AS INTEGER) AS time_to_disposition_days, al.disposition
FROM alerts al
JOIN dim_account a ON a.account_id = al.account_id
JOIN dim_rule r ON r.rule_id = al.rule_id
JOIN dim_date d1 ON d1.full_date = al.alert_date
JOIN dim_date d2 ON d2.full_date = al.disposition_date
LEFT JOIN silver_transactions t ON t.transaction_id = al.transaction_id
LEFT JOIN dim_geography g ON g.country = t.counterparty_country_standardized
