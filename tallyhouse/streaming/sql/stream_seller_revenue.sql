-- Each seller's monthly revenue once all items have arrived.
SELECT seller_id, order_month, count(*) AS item_count, sum(price)::DOUBLE AS seller_revenue
FROM period_orders
JOIN accepted_items USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id, order_month
