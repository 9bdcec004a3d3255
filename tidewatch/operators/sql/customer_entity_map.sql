-- needs: customer_typed
-- Each raw customer row mapped to the smallest ID with the same name key and birth date.
SELECT customer_id,
       min(customer_id) OVER (PARTITION BY name_key, dob) AS customer_id_resolved
FROM customer_typed
