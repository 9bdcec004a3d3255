-- needs: silver_transactions, rule_params
-- Transactions at or above the rule amount with a high-risk counterparty country.
SELECT r.rule_id, t.account_id, t.transaction_id, t.transaction_timestamp AS alert_date
FROM silver_transactions t JOIN rule_params r
  ON r.rule_type = 'high_risk_country' AND t.is_high_risk_counterparty_country AND t.amount_usd >= r.min_amt
