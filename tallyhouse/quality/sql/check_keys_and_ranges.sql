-- The violations of each row rule in the raw tables.
WITH checks(table_name, check_name, column_name, violations) AS (
    SELECT 'raw_customers', 'not_null', 'customer_id',
           count(*) - count(customer_id)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_customers', 'unique', 'customer_id',
           count(*) - count(DISTINCT row(customer_id))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', 'not_null', 'seller_id',
           count(*) - count(seller_id)
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_sellers', 'unique', 'seller_id',
           count(*) - count(DISTINCT row(seller_id))
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_products', 'not_null', 'product_id',
           count(*) - count(product_id)
    FROM raw_products
    UNION ALL
    SELECT 'raw_products', 'unique', 'product_id',
           count(*) - count(DISTINCT row(product_id))
    FROM raw_products
    UNION ALL
    SELECT 'raw_orders', 'not_null', 'order_id',
           count(*) - count(order_id)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'unique', 'order_id',
           count(*) - count(DISTINCT row(order_id))
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', 'not_null', 'order_id',
           count(*) - count(order_id)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items', 'not_null', 'order_item_id',
           count(*) - count(order_item_id)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items', 'unique', 'order_id,order_item_id',
           count(*) - count(DISTINCT row(order_id, order_item_id))
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', 'not_null', 'order_id',
           count(*) - count(order_id)
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_payments', 'not_null', 'payment_sequential',
           count(*) - count(payment_sequential)
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_payments', 'unique', 'order_id,payment_sequential',
           count(*) - count(DISTINCT row(order_id, payment_sequential))
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_items', 'non_negative', 'price',
           count(*) FILTER (price < 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items', 'non_negative', 'freight_value',
           count(*) FILTER (freight_value < 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_reviews', 'not_null', 'order_id',
           count(*) - count(order_id)
    FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_order_reviews', 'in_range', 'review_score',
           count(*) FILTER (review_score IS NULL OR review_score NOT BETWEEN 1 AND 5)
    FROM raw_order_reviews
)
SELECT *, violations = 0 AS passed
FROM checks
