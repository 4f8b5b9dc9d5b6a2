-- Items, lateness, freight and wait for each 250 km between seller and customer.
SELECT (floor(2 * 6371 * asin(sqrt(
            pow(sin(radians(c.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2)
        )) / 250) * 250)::INT AS band_km,
       count(*) AS item_count, count(*) FILTER (delivery_status = 'Late') AS late_items,
       sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight,
       avg(wait_seconds) / 86400 AS avg_delivery_days
FROM period_orders
JOIN accepted_items USING (order_id)
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN clean_sellers USING (seller_id)
LEFT JOIN zip_locations c ON c.zip_code_prefix = customer_zip_code_prefix
LEFT JOIN zip_locations s ON s.zip_code_prefix = seller_zip_code_prefix
GROUP BY band_km
