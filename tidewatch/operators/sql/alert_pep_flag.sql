-- needs: fact_alert_rows, dim_account, dim_customer
-- Each alert row with its current customer's PEP flag.
SELECT f.alert_key, c.pep_flag
FROM fact_alert_rows f JOIN dim_account a ON a.account_id = f.account_id
JOIN dim_customer c ON c.customer_id = a.customer_id AND c.is_current
