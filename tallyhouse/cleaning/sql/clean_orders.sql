-- The first row of each order, with times parsed and a delivery before the purchase blanked.
WITH typed AS (
SELECT order_id, customer_id, lower(trim(order_status, (FROM white_space))) AS order_status,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
       END AS purchased,
       CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S')
       END AS approved,
       CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')
       END AS handed_over,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
       END AS delivered,
       CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')
       END AS estimated
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
)
SELECT order_id, customer_id, order_status,
       purchased AS order_purchase_timestamp,
       approved AS order_approved_at,
       handed_over AS order_delivered_carrier_date,
       if(delivered < purchased, NULL, delivered) AS order_delivered_customer_date,
       estimated AS order_estimated_delivery_date
FROM typed
