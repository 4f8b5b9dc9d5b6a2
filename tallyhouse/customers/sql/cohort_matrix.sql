-- Cohort counts and percentages with one column per month of the period.
SELECT cohort_month, measure, cohort_label,
       max(figure) FILTER (cohort_index = 1) AS index_1,
       max(figure) FILTER (cohort_index = 2) AS index_2,
       max(figure) FILTER (cohort_index = 3) AS index_3,
       max(figure) FILTER (cohort_index = 4) AS index_4,
       max(figure) FILTER (cohort_index = 5) AS index_5,
       max(figure) FILTER (cohort_index = 6) AS index_6,
       max(figure) FILTER (cohort_index = 7) AS index_7,
       max(figure) FILTER (cohort_index = 8) AS index_8,
       max(figure) FILTER (cohort_index = 9) AS index_9,
       max(figure) FILTER (cohort_index = 10) AS index_10,
       max(figure) FILTER (cohort_index = 11) AS index_11,
       max(figure) FILTER (cohort_index = 12) AS index_12,
       max(figure) FILTER (cohort_index = 13) AS index_13,
       max(figure) FILTER (cohort_index = 14) AS index_14,
       max(figure) FILTER (cohort_index = 15) AS index_15,
       max(figure) FILTER (cohort_index = 16) AS index_16,
       max(figure) FILTER (cohort_index = 17) AS index_17,
       max(figure) FILTER (cohort_index = 18) AS index_18,
       max(figure) FILTER (cohort_index = 19) AS index_19,
       max(figure) FILTER (cohort_index = 20) AS index_20
FROM (SELECT *, unnest(['customers', 'retention_pct']) AS measure,
             unnest([customers::DOUBLE, retention_pct]) AS figure
      FROM cohort_retention)
GROUP BY cohort_month, measure, cohort_label
