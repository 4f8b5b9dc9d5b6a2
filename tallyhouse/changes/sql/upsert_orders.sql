-- The orders after the whole change feed has been merged into them.
SELECT *, NULL::BIGINT AS last_update_id
FROM clean_orders
ANTI JOIN latest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, received_at, update_count), update_id AS last_update_id
FROM latest_updates
