-- The cleaned orders in each status.
SELECT order_status, count(*) AS order_count
FROM clean_orders
WHERE order_status IS NOT NULL
GROUP BY order_status
ORDER BY order_count DESC, order_status
