-- Each month's people and revenue, split into those in their first month and the rest.
SELECT order_month,
       count(DISTINCT customer_unique_id) FILTER (cohort_index = 1) AS new_customers,
       count(DISTINCT customer_unique_id) FILTER (cohort_index > 1) AS returning_customers,
       coalesce(sum(amount) FILTER (cohort_index = 1), 0)::DOUBLE AS new_revenue,
       coalesce(sum(amount) FILTER (cohort_index > 1), 0)::DOUBLE AS returning_revenue,
       round(10000 * returning_revenue) / nullif(100 * sum(amount), 0)::DOUBLE
           AS returning_revenue_pct
FROM assign_cohorts
LEFT JOIN accepted_items USING (order_id)
GROUP BY order_month
ORDER BY order_month
