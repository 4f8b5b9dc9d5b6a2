-- The people that the repeat purchase model scores, with their true outcome.
SELECT customer_unique_id, max(purchased) >= '2018-05-01' AS bought_again
FROM person_orders
GROUP BY customer_unique_id
HAVING min(purchased) < '2018-05-01'
