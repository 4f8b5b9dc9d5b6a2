-- The orders that the review model scores, with their true outcome.
SELECT order_id, min(review_score) <= 2 AS is_low
FROM period_orders
JOIN clean_reviews USING (order_id)
WHERE purchased >= '2018-05-01'
GROUP BY order_id
