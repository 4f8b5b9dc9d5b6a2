-- The accepted items with their totals.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
       amount::DOUBLE AS total_item_value
FROM accepted_items
