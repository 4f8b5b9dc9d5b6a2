-- What becomes of each cleaned customer when the warehouse is loaded.
SELECT *,
       CASE WHEN length(customer_id) > 40 OR length(customer_unique_id) > 40
                 OR length(customer_state) > 2
                THEN 'too_long'
            ELSE 'loaded'
       END AS outcome
FROM clean_customers
