-- The ten people with the highest lifetime revenue.
SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS lifetime_revenue
FROM delivered_orders
JOIN accepted_items USING (order_id)
JOIN clean_customers USING (customer_id)
GROUP BY customer_unique_id
ORDER BY lifetime_revenue DESC NULLS FIRST, customer_unique_id
LIMIT 10
