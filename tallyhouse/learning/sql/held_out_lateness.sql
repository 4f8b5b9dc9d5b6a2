-- The orders that the lateness model scores, with their true outcome.
SELECT order_id, delivery_status = 'Late' AS is_late
FROM period_orders
WHERE purchased >= '2018-05-01' AND delivery_status <> 'Unknown'
