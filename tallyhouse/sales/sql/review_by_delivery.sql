-- The reviews of late and of on-time deliveries.
SELECT delivery_status, count(*) AS review_count,
       (200 * sum(review_score) + count(review_score)) // nullif(2 * count(review_score), 0) / 100
           AS avg_review_score
FROM delivered_orders
JOIN clean_reviews USING (order_id)
WHERE delivery_status <> 'Unknown'
GROUP BY delivery_status
ORDER BY avg_review_score DESC, delivery_status
