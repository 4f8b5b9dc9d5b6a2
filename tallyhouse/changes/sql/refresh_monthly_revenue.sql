-- The monthly mart computed afresh from the merged orders, marking the touched months.
WITH touched AS (
    SELECT DISTINCT date_trunc('month', order_purchase_timestamp) AS touched_month
    FROM (FROM clean_orders UNION ALL BY NAME FROM upsert_orders)
    SEMI JOIN order_updates USING (order_id)
)
SELECT order_month, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS total_customers, sum(amount)::DOUBLE AS total_revenue,
       (200 * sum(amount) + count(amount))::HUGEINT // nullif(2 * count(amount), 0) / 100
           AS avg_item_value,
       count(touched_month) > 0 AS refreshed
FROM (SELECT *, date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS order_month
      FROM upsert_orders)
JOIN clean_customers USING (customer_id)
JOIN accepted_items USING (order_id)
LEFT JOIN touched ON touched_month = order_month
WHERE order_status = 'delivered' AND order_month >= '2017-01-01' AND order_month < '2018-09-01'
GROUP BY order_month
ORDER BY order_month
