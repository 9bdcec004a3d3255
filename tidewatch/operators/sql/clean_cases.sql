-- Case outcomes, exact repeats once, disposition normalized.
SELECT DISTINCT case_id, rule_id, transaction_id, account_id, opened_at,
  replace(lower(trim(disposition)), ' ', '_') AS disposition, disposition_date, investigator_id,
  CAST(opened_at AS DATE) AS opened_date
FROM case_outcomes
