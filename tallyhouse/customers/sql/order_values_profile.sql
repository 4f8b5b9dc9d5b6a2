-- The size, date range and missing values of the segmentation's input.
SELECT count(*) AS row_count, count(DISTINCT customer_unique_id) AS unique_customers,
       count(DISTINCT order_id) AS unique_orders,
       min(purchased) AS first_purchase, max(purchased) AS last_purchase,
       count(*) - count(customer_unique_id) AS missing_customer_ids,
       count(*) - count(order_value) AS missing_order_values
FROM valued_orders
