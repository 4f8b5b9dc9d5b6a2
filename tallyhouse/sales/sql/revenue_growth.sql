-- Each month's revenue against that of the month with sales before it.
WITH months AS (
    SELECT order_month, sum(amount) AS present,
           lag(sum(amount)) OVER (ORDER BY order_month NULLS LAST) AS previous
    FROM delivered_orders
    JOIN accepted_items USING (order_id)
    GROUP BY order_month
)
SELECT order_month AS month, present::DOUBLE AS revenue,
       previous::DOUBLE AS previous_month_revenue,
       sign(present - previous)
           * ((2000000 * abs(present - previous) + 100 * previous)::HUGEINT
              // nullif(200 * previous, 0)::HUGEINT) / 100 AS mom_growth_pct
FROM months
ORDER BY order_month NULLS LAST
