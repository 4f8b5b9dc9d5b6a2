-- The reviews for each whole day that a delivery was early or late.
SELECT delivery_delay_days, count(*) AS review_count,
       (200 * sum(review_score) + count(review_score)) // nullif(2 * count(review_score), 0) / 100
           AS avg_review_score
FROM period_orders
JOIN clean_reviews USING (order_id)
WHERE delivery_delay_days IS NOT NULL
GROUP BY delivery_delay_days
