-- Each month's revenue with an item counted once, and counted once per review.
WITH per_order AS (
    SELECT order_id, order_month,
           (SELECT sum(amount) FROM accepted_items i WHERE i.order_id = o.order_id) AS once,
           (SELECT count(*) FROM clean_reviews r WHERE r.order_id = o.order_id) AS reviews,
           sum(amount) AS in_fact, avg(review_score) AS score
    FROM period_orders o
    JOIN clean_customers USING (customer_id)
    JOIN accepted_items USING (order_id)
    LEFT JOIN clean_reviews USING (order_id)
    GROUP BY o.order_id, order_month
)
SELECT order_month, count(*) AS total_orders, count(*) FILTER (reviews > 1) AS multi_review_orders,
       sum(once)::DOUBLE AS revenue, sum(in_fact)::DOUBLE AS fact_revenue,
       (sum(in_fact) - sum(once))::DOUBLE AS overcount, avg(score) AS avg_order_score
FROM per_order
GROUP BY order_month
