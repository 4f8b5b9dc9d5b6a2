-- The updates per day and status once the whole change feed has arrived.
SELECT changed_at::DATE AS day, order_status, count(*) AS update_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count
FROM distinct_updates
GROUP BY ALL
