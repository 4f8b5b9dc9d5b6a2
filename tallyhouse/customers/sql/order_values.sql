-- Each order with its buyer and value.
SELECT customer_unique_id, order_id, purchased AS order_purchase_timestamp,
       order_value::DOUBLE AS order_value
FROM valued_orders
ORDER BY customer_unique_id NULLS LAST, purchased, order_id
