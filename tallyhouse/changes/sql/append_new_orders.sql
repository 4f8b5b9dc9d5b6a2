-- What becomes of each order of the feed when it is offered to the loaded table.
SELECT order_id, update_id,
       CASE WHEN order_id IN (SELECT order_id FROM clean_orders) THEN 'duplicate_key'
            WHEN customer_id IS NOT NULL
                 AND customer_id NOT IN (SELECT customer_id FROM clean_customers)
                THEN 'unknown_customer'
            ELSE 'appended'
       END AS outcome
FROM latest_updates
