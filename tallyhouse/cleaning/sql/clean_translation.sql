-- The first row of each standardised native category name.
SELECT native AS product_category_name, product_category_name_english
FROM (SELECT *, lower(trim(product_category_name, (FROM white_space))) AS native
      FROM raw_category_translation)
WHERE native IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY native ORDER BY line_no) = 1
