-- needs: alert_candidates
-- Candidates with a seeded disposition and disposition date (seed 42).
SELECT alert_id, rule_id, account_id, transaction_id, alert_date, risk_score,
  CASE WHEN u <= 0.05 THEN 'sar_filed' WHEN u <= 0.12 THEN 'true_positive' ELSE 'false_positive' END AS disposition,
  CAST(alert_date + CAST(CASE WHEN band <= 0.90 THEN 1 WHEN band <= 0.97 THEN 31 ELSE 61 END + floor(day * 30) AS INTEGER) AS DATE) AS disposition_date
FROM (
  SELECT *,
    CAST(('0x' || substr(md5('42' || 'disposition' || alert_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u,
    CAST(('0x' || substr(md5('42' || 'delay_band' || alert_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS band,
    CAST(('0x' || substr(md5('42' || 'delay_day' || alert_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS day
  FROM alert_candidates
) a
