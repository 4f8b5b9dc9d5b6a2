-- The headline findings of the segmentation.
WITH summary AS (
    SELECT *, total_revenue::DECIMAL(18, 2) AS earned,
           segment IN ('At Risk', 'Can''t Lose Them') AS is_lapsed,
           row_number() OVER (ORDER BY customer_count DESC, segment) = 1 AS is_largest,
           row_number() OVER (ORDER BY total_revenue DESC, segment) = 1 AS is_richest
    FROM rfm_segment_summary
)
SELECT coalesce(sum(customer_count), 0)::BIGINT AS total_customers,
       coalesce(sum(earned), 0)::DOUBLE AS total_revenue,
       max(segment) FILTER (is_largest) AS largest_segment,
       max(customer_count) FILTER (is_largest) AS largest_customers,
       max(customer_pct) FILTER (is_largest) AS largest_customer_pct,
       max(segment) FILTER (is_richest) AS richest_segment,
       (max(earned) FILTER (is_richest))::DOUBLE AS richest_revenue,
       max(revenue_pct) FILTER (is_richest) AS richest_revenue_pct,
       max(customer_pct) FILTER (segment = 'Champions') AS champions_customer_pct,
       max(revenue_pct) FILTER (segment = 'Champions') AS champions_revenue_pct,
       (sum(customer_count) FILTER (is_lapsed))::BIGINT AS at_risk_customers,
       (sum(earned) FILTER (is_lapsed))::DOUBLE AS at_risk_revenue
FROM summary
