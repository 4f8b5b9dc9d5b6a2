-- The size of the answer to each business question.
WITH answers(report_name, report_no, row_count) AS (
    SELECT 'total_revenue', 1, count(*) FROM total_revenue
    UNION ALL
    SELECT 'revenue_trend', 2, count(*) FROM revenue_trend
    UNION ALL
    SELECT 'state_revenue', 3, count(*) FROM state_revenue
    UNION ALL
    SELECT 'top_categories', 4, count(*) FROM top_categories
    UNION ALL
    SELECT 'review_distribution', 5, count(*) FROM review_distribution
    UNION ALL
    SELECT 'review_by_delivery', 6, count(*) FROM review_by_delivery
    UNION ALL
    SELECT 'repeat_purchase_rate', 7, count(*) FROM repeat_purchase_rate
    UNION ALL
    SELECT 'top_customers', 8, count(*) FROM top_customers
    UNION ALL
    SELECT 'top_sellers', 9, count(*) FROM top_sellers
    UNION ALL
    SELECT 'revenue_growth', 10, count(*) FROM revenue_growth
)
SELECT *
FROM answers
