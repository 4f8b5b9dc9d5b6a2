-- Orders, revenue and mean item value per customer state over all history.
SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue,
       (200 * sum(amount) + count(amount))::HUGEINT // nullif(2 * count(amount), 0) / 100
           AS avg_item_value
FROM delivered_orders
JOIN accepted_items USING (order_id)
JOIN clean_customers USING (customer_id)
GROUP BY customer_state
ORDER BY total_revenue DESC NULLS FIRST, customer_state
