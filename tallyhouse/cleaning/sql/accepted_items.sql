-- The first row of each item unless it has a negative amount, with money still exact.
SELECT order_id, order_item_id, product_id, seller_id,
       CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')
       END AS shipping_limit_date,
       price, freight_value, price + freight_value AS amount
FROM (SELECT *
      FROM raw_order_items
      WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) = 1)
WHERE coalesce(price, 0) >= 0 AND coalesce(freight_value, 0) >= 0
