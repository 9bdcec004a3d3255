-- needs: silver_transactions, rule_params
-- Transactions at or above the currency-transaction-report amount.
SELECT r.rule_id, t.account_id, t.transaction_id, t.transaction_timestamp AS alert_date
FROM silver_transactions t JOIN rule_params r
  ON r.rule_type = 'ctr_threshold' AND t.amount_usd >= r.min_amt
