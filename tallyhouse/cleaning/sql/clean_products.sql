-- The first row of each product, with its category standardised and filled.
SELECT product_id,
       coalesce(lower(trim(product_category_name, (FROM white_space))), 'unknown')
           AS product_category_name,
       product_name_lenght, product_description_lenght, product_photos_qty,
       product_weight_g::DOUBLE AS product_weight_g,
       product_length_cm::DOUBLE AS product_length_cm,
       product_height_cm::DOUBLE AS product_height_cm,
       product_width_cm::DOUBLE AS product_width_cm
FROM raw_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
