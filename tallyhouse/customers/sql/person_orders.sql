-- The orders of the reporting period whose buyer is a known person.
SELECT *
FROM period_orders
JOIN clean_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
