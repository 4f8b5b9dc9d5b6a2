-- The 20 categories with the most revenue, freight excluded.
SELECT category, count(DISTINCT order_id) AS total_orders, sum(price)::DOUBLE AS product_revenue,
       (200 * sum(price) + count(price))::HUGEINT // nullif(2 * count(price), 0) / 100
           AS avg_item_price
FROM delivered_orders
JOIN accepted_items USING (order_id)
JOIN product_categories USING (product_id)
GROUP BY category
ORDER BY product_revenue DESC NULLS FIRST, category
LIMIT 20
