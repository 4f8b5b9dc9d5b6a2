-- For each month after the first purchase, the share of all people old enough who bought in it.
SELECT (cohort_index - 1)::INT AS months_since_first, count(*) AS cohorts,
       sum(acquired)::BIGINT AS eligible_customers,
       coalesce(sum(customers), 0)::BIGINT AS active_customers,
       100 * active_customers / eligible_customers AS retention_pct
FROM (SELECT cohort_month, customers AS acquired,
             unnest(range(1, date_diff('month', cohort_month, TIMESTAMP '2018-09-01') + 1))
                 AS cohort_index
      FROM cohort_retention first_months
      WHERE first_months.cohort_index = 1)
LEFT JOIN cohort_retention USING (cohort_month, cohort_index)
GROUP BY cohort_index
ORDER BY months_since_first
