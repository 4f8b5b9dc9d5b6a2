-- Every streamed review that is rejected, with its reason.
SELECT review_id,
       if(review_score BETWEEN 1 AND 5, 'null_order_id', 'invalid_score') AS reject_reason
FROM raw_order_reviews
WHERE order_id IS NULL OR coalesce(review_score, 0) NOT BETWEEN 1 AND 5
