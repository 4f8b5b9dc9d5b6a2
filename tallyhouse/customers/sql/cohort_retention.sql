-- The people of each cohort who bought in each month, and their share of it.
SELECT cohort_month, cohort_index, strftime(cohort_month, '%b %Y') AS cohort_label, customers,
       first(customers) OVER (PARTITION BY cohort_month ORDER BY cohort_index) AS cohort_size,
       100 * customers / cohort_size AS retention_pct
FROM (SELECT cohort_month, cohort_index, count(DISTINCT customer_unique_id) AS customers
      FROM assign_cohorts
      GROUP BY ALL)
