-- The cohorts' unweighted mean retention after one, three and six months.
SELECT avg(retention_pct) FILTER (cohort_index = 2) AS month_1_retention,
       avg(retention_pct) FILTER (cohort_index = 4) AS month_3_retention,
       avg(retention_pct) FILTER (cohort_index = 7) AS month_6_retention
FROM cohort_retention
