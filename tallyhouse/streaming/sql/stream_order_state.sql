-- Each order's state once the whole change feed has arrived.
SELECT order_id, update_id, changed_at, order_status,
       CASE order_delivered_customer_date > order_estimated_delivery_date
           WHEN true THEN 'Late' WHEN false THEN 'On Time' ELSE 'Unknown'
       END AS delivery_status,
       update_count
FROM latest_updates
