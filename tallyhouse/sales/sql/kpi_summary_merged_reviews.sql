-- The headline figures with each item counted once, and scored by its order's mean review.
WITH sold AS (
    SELECT amount, score
    FROM period_orders
    JOIN clean_customers USING (customer_id)
    JOIN accepted_items USING (order_id)
    LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM clean_reviews GROUP BY order_id)
        USING (order_id)
)
SELECT total_orders, total_customers, (SELECT sum(amount) FROM sold)::DOUBLE AS total_revenue,
       (200 * (SELECT sum(amount) FROM sold) + total_orders)::HUGEINT
           // nullif(2 * total_orders, 0) / 100 AS average_order_value,
       (SELECT round(avg(score)::DECIMAL(18, 11), 2) FROM sold)::DOUBLE AS avg_review_score,
       on_time_delivery_rate_pct, repeat_purchase_rate_pct
FROM kpi_summary
