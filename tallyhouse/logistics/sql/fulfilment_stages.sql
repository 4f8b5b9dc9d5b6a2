-- Mean days spent on approval, with the seller and in transit, per month and delivery status.
SELECT order_month, delivery_status, count(*) AS order_count,
       (200 * sum(approval) + 86400 * count(*)) // (2 * 86400 * count(*)) / 100
           AS avg_approval_days,
       (200 * sum(handling) + 86400 * count(*)) // (2 * 86400 * count(*)) / 100
           AS avg_handling_days,
       (200 * sum(transit) + 86400 * count(*)) // (2 * 86400 * count(*)) / 100
           AS avg_transit_days
FROM (SELECT order_month, delivery_status,
             date_sub('second', purchased, order_approved_at) AS approval,
             date_sub('second', order_approved_at, order_delivered_carrier_date) AS handling,
             date_sub('second', order_delivered_carrier_date, delivered) AS transit
      FROM period_orders
      JOIN clean_orders USING (order_id))
WHERE approval >= 0 AND handling >= 0 AND transit >= 0
GROUP BY order_month, delivery_status
