-- needs: silver_transactions, clean_cases
-- Alert volume and SAR cases caught at candidate reporting thresholds.
SELECT CAST(th.t AS DECIMAL(18,2)) AS threshold,
  CAST((SELECT count(*) FROM silver_transactions s WHERE s.amount_usd >= th.t) AS BIGINT) AS alert_count,
  CAST((SELECT count(DISTINCT account_id) FROM silver_transactions s WHERE s.amount_usd >= th.t) AS BIGINT) AS distinct_accounts,
  CAST((SELECT count(DISTINCT c.case_id) FROM clean_cases c WHERE c.disposition = 'sar_filed'
        AND c.transaction_id IN (SELECT transaction_id FROM silver_transactions s WHERE s.amount_usd >= th.t)) AS BIGINT) AS sar_cases_caught,
  CAST((SELECT count(DISTINCT case_id) FROM clean_cases WHERE disposition = 'sar_filed') AS BIGINT) AS sar_cases_total
FROM (VALUES (5000), (7500), (10000), (12500), (15000), (20000)) th(t)
