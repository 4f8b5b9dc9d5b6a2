-- Each product's category: its English name, else its native one.
SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
FROM clean_products
LEFT JOIN clean_translation USING (product_category_name)
