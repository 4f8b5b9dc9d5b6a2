-- The 20 known sellers with the most revenue, freight excluded.
SELECT seller_id, seller_state, count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS seller_revenue
FROM delivered_orders
JOIN accepted_items USING (order_id)
JOIN clean_sellers USING (seller_id)
GROUP BY seller_id, seller_state
ORDER BY seller_revenue DESC NULLS FIRST, seller_id
LIMIT 20
