-- Each known seller's revenue, late orders and reviews, and their rank in their state.
WITH sold AS (
    SELECT seller_id, seller_state, order_id, delivery_status, sum(price) AS price
    FROM period_orders
    JOIN accepted_items USING (order_id)
    JOIN clean_sellers USING (seller_id)
    GROUP BY ALL
),
rated AS (
    SELECT seller_id, count(review_score) AS review_count, avg(review_score) AS avg_review_score
    FROM sold
    LEFT JOIN clean_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, seller_state, coalesce(sum(price), 0)::DOUBLE AS seller_revenue,
       count(*) AS total_orders, count(*) FILTER (delivery_status = 'Late') AS late_orders,
       review_count, avg_review_score,
       rank() OVER (PARTITION BY seller_state ORDER BY coalesce(sum(price), 0) DESC) AS state_rank
FROM sold
JOIN rated USING (seller_id)
GROUP BY seller_id, seller_state, review_count, avg_review_score
