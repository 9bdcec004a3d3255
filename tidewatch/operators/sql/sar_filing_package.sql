-- needs: clean_cases, ranked_accounts, silver_customers, transaction_versions
-- Identity, accounts, rules, period and total of the transactions reported per subject.
WITH filed AS (
  SELECT DISTINCT case_id, rule_id, c.account_id, transaction_id, coalesce(a.customer_id_resolved, c.account_id) AS subject_id,
    a.customer_id_resolved IS NOT NULL AS is_known_customer
  FROM clean_cases c LEFT JOIN ranked_accounts a ON a.account_id = c.account_id AND a.rn = 1
  WHERE disposition = 'sar_filed'
), latest AS (
  SELECT transaction_id, amount_usd, txn_time FROM transaction_versions WHERE amount_usd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY TRY_CAST(load_timestamp AS TIMESTAMP) DESC NULLS LAST, amount_usd DESC, txn_time DESC NULLS LAST) = 1
), listed AS (
  SELECT subject_id, is_known_customer, string_agg(DISTINCT account_id, ';' ORDER BY account_id) AS account_ids,
    string_agg(DISTINCT rule_id, ';' ORDER BY rule_id) AS rule_ids, count(DISTINCT case_id) AS sar_case_count
  FROM filed GROUP BY ALL
), activity AS (
  SELECT subject_id, is_known_customer, count(*) AS transaction_count,
    CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS total_amount_usd,
    CAST(min(txn_time) AS DATE) AS first_activity_date, CAST(max(txn_time) AS DATE) AS last_activity_date
  FROM (SELECT DISTINCT subject_id, is_known_customer, transaction_id FROM filed) f LEFT JOIN latest USING (transaction_id)
  GROUP BY ALL
)
SELECT subject_id, is_known_customer, full_name_standardized, dob, ssn_id_number, country_standardized, occupation_business_type,
  account_ids, rule_ids, sar_case_count, transaction_count, total_amount_usd, first_activity_date, last_activity_date
FROM listed JOIN activity USING (subject_id, is_known_customer)
LEFT JOIN silver_customers s ON is_known_customer AND s.customer_id_resolved = subject_id
