-- needs: ranked_accounts, dim_customer
-- Account dimension (first load): surviving rows linked to the current customer version.
SELECT ('0x' || substr(md5(a.account_id), 1, 15))::BIGINT AS account_key, a.account_id, c.customer_key,
  a.customer_id_resolved AS customer_id, a.account_type, a.is_new_account_flag, a.status
FROM ranked_accounts a JOIN dim_customer c ON c.customer_id = a.customer_id_resolved AND c.is_current
WHERE a.rn = 1
