-- Trade within and between states, over the loaded tables.
SELECT seller_state, customer_state,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       sum(amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (order_id IN (
           SELECT order_id FROM payment_outcomes
           WHERE outcome = 'loaded' AND payment_installments > 1)) AS installment_orders,
       count(DISTINCT order_id) FILTER (order_id IN (
           SELECT order_id FROM review_outcomes WHERE outcome = 'loaded')) AS reviewed_orders,
       count(DISTINCT order_id) FILTER (customer_zip_code_prefix IN (
           SELECT geolocation_zip_code_prefix FROM point_outcomes
           WHERE outcome = 'loaded')) AS mapped_orders,
       count(*) OVER () AS exported_rows
FROM item_outcomes
JOIN period_orders USING (order_id)
JOIN clean_customers USING (customer_id)
JOIN clean_sellers USING (seller_id)
LEFT JOIN clean_products USING (product_id)
LEFT JOIN clean_translation USING (product_category_name)
WHERE outcome = 'loaded'
GROUP BY seller_state, customer_state, category
