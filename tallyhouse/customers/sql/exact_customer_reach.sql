-- The true counts that the reach sketches estimate.
SELECT ['month_state', 'month', 'state', 'all'][grouping(order_month, customer_state) + 1] AS level,
       order_month, customer_state, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS customers
FROM person_orders
GROUP BY CUBE (order_month, customer_state)
HAVING count(*) > 0
