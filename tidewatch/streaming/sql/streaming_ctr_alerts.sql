-- needs: arrivals, rule_params
-- First arrival at or above each threshold rule's amount, per (rule, transaction ID).
SELECT r.rule_id, a.transaction_id, a.account_id, a.amount_usd, a.transaction_timestamp AS alert_time
FROM arrivals a JOIN rule_params r ON r.rule_type = 'ctr_threshold' AND a.amount_usd >= r.min_amt
QUALIFY row_number() OVER (PARTITION BY r.rule_id, a.transaction_id
  ORDER BY a.load_time ASC NULLS LAST, a.transaction_timestamp ASC NULLS FIRST, a.amount_usd, a.account_id) = 1
