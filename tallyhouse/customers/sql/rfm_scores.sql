-- Each person's scores. A value exceeds the quantile at sorted position x exactly when more than x
-- values are smaller than it.
WITH placed AS (
    SELECT *, count(*) OVER () - 1 AS last_position,
           rank() OVER (ORDER BY recency) - 1 AS more_recent,
           rank() OVER (ORDER BY monetary) - 1 AS spending_less
    FROM rfm_metrics
)
SELECT customer_unique_id,
       (5 - len([k FOR k IN [1, 2, 3, 4] IF 5 * more_recent > k * last_position]))::INT AS r_score,
       [1, 3, 4, 5][least(frequency, 4)] AS f_score,
       (1 + len([k FOR k IN [1, 2, 3, 4] IF 5 * spending_less > k * last_position]))::INT
           AS m_score,
       concat(r_score, f_score, m_score) AS rfm_score, r_score + f_score + m_score AS rfm_combined
FROM placed
