-- Orders and revenue per purchase month over all history.
SELECT order_month AS month, count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue
FROM delivered_orders
JOIN accepted_items USING (order_id)
GROUP BY order_month
ORDER BY order_month NULLS LAST
