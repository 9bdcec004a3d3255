-- needs: silver_accounts
-- Silver accounts ranked within each account ID; rank 1 survives.
SELECT account_id, customer_id_resolved, account_type, open_date, status, is_new_account_flag,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY open_date DESC NULLS LAST,
       customer_id_resolved ASC NULLS LAST, account_type ASC NULLS LAST, status ASC NULLS LAST) AS INTEGER) AS rn
FROM silver_accounts
