-- needs: arrivals, rule_params, high_risk_countries
-- First qualifying arrival per (high-risk rule, transaction ID).
SELECT r.rule_id, a.transaction_id, a.account_id, a.counterparty_country_standardized, a.amount_usd
FROM arrivals a JOIN rule_params r ON r.rule_type = 'high_risk_country' AND a.amount_usd >= r.min_amt
WHERE a.counterparty_country_standardized IN (SELECT country FROM high_risk_countries)
QUALIFY row_number() OVER (PARTITION BY r.rule_id, a.transaction_id
  ORDER BY a.load_time ASC NULLS LAST, a.transaction_timestamp ASC NULLS FIRST, a.amount_usd, a.account_id,
           a.counterparty_country_standardized) = 1
