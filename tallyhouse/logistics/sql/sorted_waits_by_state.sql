-- Each customer state's waits in days, in order, from which the true percentiles can be read.
SELECT customer_state, list(wait_seconds / 86400 ORDER BY wait_seconds) AS waits
FROM period_orders
JOIN clean_customers USING (customer_id)
WHERE delivered IS NOT NULL
GROUP BY customer_state
