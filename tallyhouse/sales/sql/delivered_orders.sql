-- Delivered orders of any date, with their month and how their delivery went.
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchased,
       order_delivered_customer_date AS delivered,
       order_estimated_delivery_date AS estimated,
       date_trunc('month', purchased)::TIMESTAMP AS order_month,
       date_sub('second', purchased, delivered) AS wait_seconds,
       date_sub('day', purchased, delivered)::INT AS delivery_days,
       date_sub('day', estimated, delivered)::INT AS delivery_delay_days,
       CASE WHEN delivered IS NULL OR estimated IS NULL THEN 'Unknown'
            WHEN delivered <= estimated THEN 'On Time'
            ELSE 'Late'
       END AS delivery_status
FROM clean_orders
WHERE order_status = 'delivered'
