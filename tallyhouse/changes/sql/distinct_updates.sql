-- Each update of the change feed once, cleaned like an order.
SELECT DISTINCT * REPLACE (
    lower(trim(order_status, (FROM white_space))) AS order_status,
    if(order_delivered_customer_date < order_purchase_timestamp, NULL,
       order_delivered_customer_date) AS order_delivered_customer_date)
FROM order_updates
