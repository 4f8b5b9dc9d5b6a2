-- Each person's revenue rank, and the share of people and revenue at or above their level.
SELECT customer_unique_id, monetary, rank() OVER best_first AS revenue_rank,
       100 * count(*) OVER best_first / count(*) OVER () AS top_customer_pct,
       (10000 * sum(spent) OVER best_first)::DOUBLE / nullif(100 * sum(spent) OVER (), 0)::DOUBLE
           AS top_revenue_pct
FROM (SELECT *, monetary::DECIMAL(18, 2) AS spent FROM rfm_metrics)
WINDOW best_first AS (ORDER BY spent DESC)
