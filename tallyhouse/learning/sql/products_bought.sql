-- The products that each person bought before the cutoff, and from it on.
SELECT DISTINCT purchased < '2018-05-01' AS is_past, customer_unique_id, product_id
FROM person_orders
JOIN accepted_items USING (order_id)
WHERE product_id IS NOT NULL
