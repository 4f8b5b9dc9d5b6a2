-- The spells that each order spent in a status.
WITH starts AS (
    SELECT order_id, order_status, changed_at, update_id
    FROM distinct_updates
    WINDOW by_change AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER by_change = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER by_change
)
SELECT order_id, (row_number() OVER by_start)::INT AS spell_no, order_status,
       changed_at AS valid_from, lead(changed_at) OVER by_start AS valid_to,
       date_sub('second', valid_from, valid_to) AS seconds_in_status
FROM starts
WINDOW by_start AS (PARTITION BY order_id ORDER BY changed_at, update_id)
