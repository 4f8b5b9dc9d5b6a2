-- The orphan rows of each foreign key in the raw tables.
WITH checks(child_table, child_column, parent_table, checked_rows, orphan_rows, orphan_keys) AS (
    SELECT 'raw_orders', 'customer_id', 'raw_customers', count(customer_id),
           count(customer_id) FILTER (known IS NULL),
           count(DISTINCT customer_id) FILTER (known IS NULL)
    FROM raw_orders
    LEFT JOIN (SELECT DISTINCT customer_id AS known FROM raw_customers) ON known = customer_id
    UNION ALL
    SELECT 'raw_order_items', 'order_id', 'raw_orders', count(order_id),
           count(order_id) FILTER (known IS NULL),
           count(DISTINCT order_id) FILTER (known IS NULL)
    FROM raw_order_items
    LEFT JOIN (SELECT DISTINCT order_id AS known FROM raw_orders) ON known = order_id
    UNION ALL
    SELECT 'raw_order_items', 'product_id', 'raw_products', count(product_id),
           count(product_id) FILTER (known IS NULL),
           count(DISTINCT product_id) FILTER (known IS NULL)
    FROM raw_order_items
    LEFT JOIN (SELECT DISTINCT product_id AS known FROM raw_products) ON known = product_id
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', 'raw_sellers', count(seller_id),
           count(seller_id) FILTER (known IS NULL),
           count(DISTINCT seller_id) FILTER (known IS NULL)
    FROM raw_order_items
    LEFT JOIN (SELECT DISTINCT seller_id AS known FROM raw_sellers) ON known = seller_id
    UNION ALL
    SELECT 'raw_order_payments', 'order_id', 'raw_orders', count(order_id),
           count(order_id) FILTER (known IS NULL),
           count(DISTINCT order_id) FILTER (known IS NULL)
    FROM raw_order_payments
    LEFT JOIN (SELECT DISTINCT order_id AS known FROM raw_orders) ON known = order_id
    UNION ALL
    SELECT 'raw_order_reviews', 'order_id', 'raw_orders', count(order_id),
           count(order_id) FILTER (known IS NULL),
           count(DISTINCT order_id) FILTER (known IS NULL)
    FROM raw_order_reviews
    LEFT JOIN (SELECT DISTINCT order_id AS known FROM raw_orders) ON known = order_id
)
SELECT *, orphan_rows = 0 AS passed
FROM checks
