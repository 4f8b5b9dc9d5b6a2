-- Each cohort's revenue, running revenue and running revenue per person, for every month.
WITH grid AS (
    SELECT cohort_month, cohort_size,
           unnest(range(1, date_diff('month', cohort_month, TIMESTAMP '2018-09-01') + 1))::INT
               AS cohort_index
    FROM (SELECT DISTINCT cohort_month, cohort_size FROM cohort_retention)
),
cells AS (
    SELECT cohort_month, cohort_index, sum(amount) AS earned
    FROM assign_cohorts
    JOIN accepted_items USING (order_id)
    GROUP BY ALL
)
SELECT cohort_month, cohort_index, cohort_size, coalesce(earned, 0)::DOUBLE AS revenue,
       (sum(coalesce(earned, 0)) OVER (PARTITION BY cohort_month ORDER BY cohort_index))::DOUBLE
           AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM grid
LEFT JOIN cells USING (cohort_month, cohort_index)
