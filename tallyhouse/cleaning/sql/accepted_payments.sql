-- The first row of each payment, with money still exact.
SELECT * EXCLUDE (line_no)
FROM raw_order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY line_no) = 1
