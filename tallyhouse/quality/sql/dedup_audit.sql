-- The rows that each table loses as repeats, and its keys with conflicting versions.
WITH distinct_reviews AS (
SELECT DISTINCT review_id, order_id, review_score,
       coalesce(review_comment_title, ''), coalesce(review_comment_message, ''),
       CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')
       END AS created,
       CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')
       END AS answered
FROM raw_order_reviews
),
audits(table_name, rows_before, rows_after, conflicting_keys) AS (
    SELECT 'raw_customers', (SELECT count(*) FROM raw_customers), count(*),
           count(*) FILTER (versions > 1)
    FROM (SELECT count(*) AS versions
          FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM raw_customers)
          GROUP BY customer_id)
    UNION ALL
    SELECT 'raw_sellers', (SELECT count(*) FROM raw_sellers), count(*),
           count(*) FILTER (versions > 1)
    FROM (SELECT count(*) AS versions
          FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM raw_sellers)
          GROUP BY seller_id)
    UNION ALL
    SELECT 'raw_products', (SELECT count(*) FROM raw_products), count(*),
           count(*) FILTER (versions > 1)
    FROM (SELECT count(*) AS versions
          FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM raw_products)
          GROUP BY product_id)
    UNION ALL
    SELECT 'raw_orders', (SELECT count(*) FROM raw_orders), count(*),
           count(*) FILTER (versions > 1)
    FROM (SELECT count(*) AS versions
          FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM raw_orders)
          GROUP BY order_id)
    UNION ALL
    SELECT 'raw_order_items', (SELECT count(*) FROM raw_order_items), count(*),
           count(*) FILTER (versions > 1)
    FROM (SELECT count(*) AS versions
          FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM raw_order_items)
          GROUP BY order_id, order_item_id)
    UNION ALL
    SELECT 'raw_order_reviews', (SELECT count(*) FROM raw_order_reviews), count(*), NULL
    FROM distinct_reviews
)
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed,
       conflicting_keys
FROM audits
