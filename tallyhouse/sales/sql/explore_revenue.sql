-- The points of the month, state and category revenue charts.
WITH points(chart, label, revenue) AS (
    SELECT 'month', strftime(order_month, '%Y-%m'), sum(amount)
    FROM delivered_orders
    JOIN accepted_items USING (order_id)
    GROUP BY order_month
    UNION ALL
    SELECT 'state', customer_state, sum(amount)
    FROM delivered_orders
    JOIN accepted_items USING (order_id)
    JOIN clean_customers USING (customer_id)
    GROUP BY customer_state
    UNION ALL
    SELECT 'category', category, sum(price)
    FROM accepted_items
    JOIN product_categories USING (product_id)
    GROUP BY category
)
SELECT chart,
       row_number() OVER (
           PARTITION BY chart ORDER BY if(chart = 'month', 0, revenue) DESC NULLS FIRST, label
       )::INT AS position,
       label, revenue::DOUBLE AS revenue
FROM points
QUALIFY chart = 'month' OR position <= if(chart = 'state', 15, 20)
