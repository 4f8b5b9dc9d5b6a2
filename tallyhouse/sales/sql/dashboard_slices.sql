-- Orders, people and revenue for every combination of month, state and category.
SELECT ['month_state_category', 'month_state', 'month_category', 'month', 'state_category',
        'state', 'category', 'all'][grouping(order_month, customer_state, shelf) + 1] AS slice_name,
       order_month, customer_state, shelf AS category_name_english,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS total_customers, sum(amount)::DOUBLE AS total_revenue
FROM (SELECT *, coalesce(category, 'unknown') AS shelf
      FROM period_orders
      JOIN clean_customers USING (customer_id)
      JOIN accepted_items USING (order_id)
      LEFT JOIN product_categories USING (product_id))
GROUP BY CUBE (order_month, customer_state, shelf)
HAVING count(*) > 0
