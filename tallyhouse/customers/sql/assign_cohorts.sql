-- Each order with its buyer's first month and the months since then.
SELECT order_id, customer_unique_id, purchased AS order_purchase_timestamp, order_month,
       min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
       (date_diff('month', cohort_month, order_month) + 1)::INT AS cohort_index
FROM person_orders
