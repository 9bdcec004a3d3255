-- needs: silver_transactions, rule_params
-- Latest hit per (structuring rule, account), counting candidates pairwise.
SELECT rule_id, account_id, transaction_id, alert_date, cluster_count
FROM (
  SELECT c.rule_id, c.account_id, c.transaction_id, c.transaction_timestamp AS alert_date,
         CAST(count(*) AS BIGINT) AS cluster_count, max(c.min_count) AS min_count
  FROM (
    SELECT row_number() OVER () AS rid, r.rule_id, r.window_hrs, r.min_count, t.account_id, t.transaction_id, t.transaction_timestamp
    FROM silver_transactions t JOIN rule_params r
      ON r.rule_type = 'structuring' AND t.direction = 'debit' AND t.transaction_timestamp IS NOT NULL
     AND t.amount_usd BETWEEN r.min_amt AND r.max_amt
  ) c
  JOIN (
    SELECT r.rule_id, t.account_id, t.transaction_timestamp
    FROM silver_transactions t JOIN rule_params r
      ON r.rule_type = 'structuring' AND t.direction = 'debit' AND t.transaction_timestamp IS NOT NULL
     AND t.amount_usd BETWEEN r.min_amt AND r.max_amt
  ) o ON o.rule_id = c.rule_id AND o.account_id = c.account_id
     AND o.transaction_timestamp BETWEEN c.transaction_timestamp - to_hours(c.window_hrs) AND c.transaction_timestamp
  GROUP BY c.rid, c.rule_id, c.account_id, c.transaction_id, c.transaction_timestamp
) x
WHERE cluster_count >= min_count
QUALIFY row_number() OVER (PARTITION BY rule_id, account_id ORDER BY alert_date DESC, transaction_id ASC) = 1
