-- The mean wait for a delivery, overall and per customer state.
SELECT 'all' AS level, NULL::VARCHAR AS customer_state, count(*) AS order_count,
       (200 * sum(wait_seconds) + 86400 * count(*)) // nullif(2 * 86400 * count(*), 0) / 100
           AS avg_delivery_days
FROM period_orders
WHERE delivered IS NOT NULL
UNION ALL
SELECT 'state', customer_state, count(*),
       (200 * sum(wait_seconds) + 86400 * count(*)) // nullif(2 * 86400 * count(*), 0) / 100
FROM period_orders
JOIN clean_customers USING (customer_id)
WHERE delivered IS NOT NULL
GROUP BY customer_state
