-- What becomes of each cleaned order when the warehouse is loaded.
SELECT *,
       CASE WHEN length(order_id) > 40 OR length(customer_id) > 40
                THEN 'too_long'
            WHEN customer_id IS NOT NULL AND customer_id NOT IN (
                SELECT customer_id FROM customer_outcomes WHERE outcome = 'loaded')
                THEN 'orphan'
            ELSE 'loaded'
       END AS outcome
FROM clean_orders
