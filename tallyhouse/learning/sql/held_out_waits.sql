-- The orders that the waiting time model scores, with their true wait.
SELECT order_id, wait_seconds / 86400 AS actual_days
FROM period_orders
WHERE purchased >= '2018-05-01' AND delivered IS NOT NULL
