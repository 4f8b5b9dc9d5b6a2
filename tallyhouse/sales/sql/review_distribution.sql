-- The number and share of reviews with each score.
SELECT review_score, count(*) AS review_count,
       (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100
           AS pct_of_reviews
FROM clean_reviews
GROUP BY review_score
ORDER BY review_score
