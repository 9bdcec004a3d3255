-- needs: silver_transactions, rule_params
-- Earliest debit per (rapid-movement rule, account) that moves out pct of an earlier credit.
SELECT r.rule_id, d.account_id, d.transaction_id, d.transaction_timestamp AS alert_date,
       c.amount_usd AS inbound_amount, d.amount_usd AS outbound_amount
FROM rule_params r
JOIN silver_transactions c
  ON r.rule_type = 'rapid_movement' AND c.direction = 'credit' AND c.amount_usd >= r.min_amt
 AND c.transaction_timestamp IS NOT NULL
JOIN silver_transactions d
  ON d.account_id = c.account_id AND d.direction = 'debit' AND d.amount_usd IS NOT NULL
 AND d.transaction_timestamp > c.transaction_timestamp
 AND d.transaction_timestamp <= c.transaction_timestamp + to_days(r.window_days)
 AND d.amount_usd >= r.min_pct_outbound * c.amount_usd
QUALIFY row_number() OVER (PARTITION BY r.rule_id, d.account_id
                           ORDER BY d.transaction_timestamp, d.transaction_id, c.amount_usd) = 1
