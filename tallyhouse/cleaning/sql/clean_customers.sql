-- The first row of each customer id, with city and state standardised.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(trim(customer_city, (FROM white_space))) AS customer_city,
       upper(trim(customer_state, (FROM white_space))) AS customer_state
FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
