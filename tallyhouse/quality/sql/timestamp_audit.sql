-- The missing and the unparseable texts of each time column.
WITH time_columns(table_name, column_name, texts) AS (
    SELECT 'raw_orders', 'order_purchase_timestamp', list(order_purchase_timestamp)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'order_approved_at', list(order_approved_at)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'order_delivered_carrier_date', list(order_delivered_carrier_date)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'order_delivered_customer_date', list(order_delivered_customer_date)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'order_estimated_delivery_date', list(order_estimated_delivery_date)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', 'shipping_limit_date', list(shipping_limit_date)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_reviews', 'review_creation_date', list(review_creation_date)
    FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_order_reviews', 'review_answer_timestamp', list(review_answer_timestamp)
    FROM raw_order_reviews
)
SELECT table_name, column_name,
       coalesce(len([t FOR t IN texts IF t IS NULL]), 0) AS missing_count,
       coalesce(len([t FOR t IN texts IF t IS DISTINCT FROM
                     strftime(try_strptime(t, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')]), 0)
           AS unparseable_count,
       missing_count + unparseable_count AS null_after_parsing
FROM time_columns
