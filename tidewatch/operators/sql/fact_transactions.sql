-- needs: silver_transactions, dim_account, dim_geography, dim_date, structuring_hits, rapid_movement_hits
-- Transaction fact (first load).
SELECT t.transaction_id AS transaction_key, t.account_id, g.country, d.date_key, t.amount_usd, t.channel, t.direction,
  t.transaction_id IN (SELECT transaction_id FROM structuring_hits) AS structuring_flag,
  t.transaction_id IN (SELECT transaction_id FROM rapid_movement_hits) AS rapid_movement_flag
FROM silver_transactions t
JOIN dim_account a ON a.account_id = t.account_id
JOIN dim_geography g ON g.country = t.counterparty_country_standardized
JOIN dim_date d ON d.full_date = t.transaction_date
