-- How often and how soon people order again, by how their first order went.
WITH firsts AS (
    SELECT order_id, delivery_status,
           date_sub('second', purchased, lead(purchased) OVER by_time) AS gap
    FROM person_orders
    WINDOW by_time AS (PARTITION BY customer_unique_id ORDER BY purchased, order_id)
    QUALIFY row_number() OVER by_time = 1
)
SELECT delivery_status, first_review_score, count(*) AS customers, count(gap) AS repeat_customers,
       100 * count(gap) / count(*) AS repeat_rate_pct, avg(gap) / 86400 AS avg_days_to_second
FROM firsts
LEFT JOIN (SELECT order_id, min(review_score) AS first_review_score
           FROM clean_reviews
           GROUP BY order_id) USING (order_id)
GROUP BY delivery_status, first_review_score
