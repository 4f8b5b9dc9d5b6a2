-- The orders of the reporting period that have a customer and items, with their exact value.
SELECT customer_unique_id, customer_state, order_id, purchased, sum(amount) AS order_value
FROM period_orders
JOIN clean_customers USING (customer_id)
JOIN accepted_items USING (order_id)
GROUP BY ALL
