-- What each order's items cost against what was paid for it.
SELECT order_id, owed::DOUBLE AS items_total, paid::DOUBLE AS paid_total,
       coalesce(payments, 0) AS payment_count, (paid - owed)::DOUBLE AS difference,
       CASE WHEN owed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'unpaid'
            WHEN paid = owed THEN 'matched'
            WHEN paid > owed THEN 'overpaid'
            ELSE 'underpaid'
       END AS outcome
FROM clean_orders
LEFT JOIN (SELECT order_id, sum(amount) AS owed
           FROM accepted_items
           GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid, count(*) AS payments
           FROM accepted_payments
           GROUP BY order_id) USING (order_id)
