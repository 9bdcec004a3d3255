-- needs: on_time_arrivals, rule_params
-- Kept structuring candidates whose arrived window count reaches the rule count.
WITH cand AS (
  SELECT row_number() OVER () AS rid, r.rule_id, r.window_hrs, r.min_count, a.*
  FROM on_time_arrivals a JOIN rule_params r ON r.rule_type = 'structuring'
  WHERE (a.batch_watermark_base IS NULL OR a.transaction_timestamp >= a.batch_watermark_base - to_hours(r.window_hrs))
    AND a.direction = 'debit' AND a.amount_usd BETWEEN r.min_amt AND r.max_amt
)
SELECT c.rule_id, c.account_id, c.transaction_id, c.transaction_timestamp AS alert_time, CAST(count(*) AS BIGINT) AS cluster_count
FROM cand c JOIN cand o ON o.rule_id = c.rule_id AND o.account_id = c.account_id AND o.load_date <= c.load_date
  AND o.transaction_timestamp BETWEEN c.transaction_timestamp - to_hours(c.window_hrs) AND c.transaction_timestamp
GROUP BY c.rid, c.rule_id, c.account_id, c.transaction_id, c.transaction_timestamp
HAVING count(*) >= max(c.min_count)
