-- The rows and revenue of each dashboard mart.
WITH manifest(export_name, row_count, revenue) AS (
    SELECT 'orders_fact', count(*), sum(total_value::DECIMAL(18, 2))::DOUBLE
    FROM orders_fact
    UNION ALL
    SELECT 'monthly_revenue', count(*), sum(total_revenue::DECIMAL(18, 2))::DOUBLE
    FROM monthly_revenue
    UNION ALL
    SELECT 'revenue_by_state', count(*), sum(total_revenue::DECIMAL(18, 2))::DOUBLE
    FROM revenue_by_state
    UNION ALL
    SELECT 'revenue_by_category', count(*), sum(total_revenue::DECIMAL(18, 2))::DOUBLE
    FROM revenue_by_category
    UNION ALL
    SELECT 'delivery_review_summary', count(*), sum(total_revenue::DECIMAL(18, 2))::DOUBLE
    FROM delivery_review_summary
    UNION ALL
    SELECT 'kpi_summary', count(*), sum(total_revenue::DECIMAL(18, 2))::DOUBLE
    FROM kpi_summary
)
SELECT *
FROM manifest
