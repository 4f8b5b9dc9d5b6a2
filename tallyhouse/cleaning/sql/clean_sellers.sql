-- The first row of each seller id, with city and state standardised.
SELECT seller_id, seller_zip_code_prefix,
       lower(trim(seller_city, (FROM white_space))) AS seller_city,
       upper(trim(seller_state, (FROM white_space))) AS seller_state
FROM raw_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no) = 1
