-- The distinct reviews that have an order id and a valid score.
SELECT DISTINCT review_id, order_id, review_score,
       coalesce(review_comment_title, '') AS review_comment_title,
       coalesce(review_comment_message, '') AS review_comment_message,
       CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')
       END AS review_creation_date,
       CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')
       END AS review_answer_timestamp
FROM raw_order_reviews
WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
