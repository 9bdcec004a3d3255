-- needs: structuring_hits, rapid_movement_hits, high_risk_country_hits, ctr_hits, rule_severity, ranked_accounts, customer_base_risk, silver_transactions
-- Stacked rule hits with a deterministic ID and a 0-100 risk score.
SELECT md5(h.rule_id || '|' || h.account_id || '|' || h.transaction_id) AS alert_id,
  h.rule_id, h.account_id, h.transaction_id, CAST(h.alert_date AS DATE) AS alert_date,
  CAST(least(100, coalesce(s.rule_severity, 0) + 0.2 * coalesce(b.customer_base_risk_score, 0)
                  + 2 * coalesce(t.txn_count_velocity_7day, 0)) AS DECIMAL(5,2)) AS risk_score
FROM (
  SELECT rule_id, account_id, transaction_id, alert_date FROM structuring_hits
  UNION ALL SELECT rule_id, account_id, transaction_id, alert_date FROM rapid_movement_hits
  UNION ALL SELECT rule_id, account_id, transaction_id, alert_date FROM high_risk_country_hits
  UNION ALL SELECT rule_id, account_id, transaction_id, alert_date FROM ctr_hits
) h
LEFT JOIN rule_severity s ON s.rule_id = h.rule_id
LEFT JOIN ranked_accounts o ON o.account_id = h.account_id AND o.rn = 1
LEFT JOIN customer_base_risk b ON b.customer_id_resolved = o.customer_id_resolved
LEFT JOIN silver_transactions t ON t.transaction_id = h.transaction_id
