-- Each order's latest update, and its number of updates.
SELECT *, count(*) OVER (PARTITION BY order_id) AS update_count
FROM distinct_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
