-- The people whose monetary value is at or below its 99th percentile.
SELECT customer_unique_id, recency, monetary, segment
FROM rfm_segments
QUALIFY 100 * (rank() OVER (ORDER BY monetary) - 1) <= 99 * (count(*) OVER () - 1)
