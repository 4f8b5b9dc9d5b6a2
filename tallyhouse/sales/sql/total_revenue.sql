-- Orders, revenue and mean item value over all delivered orders.
SELECT count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS total_revenue,
       (200 * sum(amount) + count(amount))::HUGEINT // nullif(2 * count(amount), 0) / 100
           AS avg_item_value
FROM delivered_orders
JOIN accepted_items USING (order_id)
