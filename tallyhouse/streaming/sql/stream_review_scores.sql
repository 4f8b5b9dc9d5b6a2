-- Each month's distribution of scores once all reviews have arrived.
SELECT *,
       (20000 * review_count + sum(review_count) OVER in_month)
           // (2 * sum(review_count) OVER in_month) / 100 AS pct_of_month
FROM (SELECT date_trunc('month', review_creation_date)::TIMESTAMP AS review_month, review_score,
             count(*) AS review_count
      FROM clean_reviews
      GROUP BY ALL)
WINDOW in_month AS (PARTITION BY review_month)
