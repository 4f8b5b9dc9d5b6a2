-- What becomes of each cleaned item when the warehouse is loaded.
SELECT *,
       CASE WHEN length(order_id) > 40 OR length(product_id) > 40 OR length(seller_id) > 40
                THEN 'too_long'
            WHEN order_id IS NOT NULL AND order_id NOT IN (
                SELECT order_id FROM order_outcomes WHERE outcome = 'loaded')
                THEN 'orphan'
            WHEN product_id IS NOT NULL AND product_id NOT IN (
                SELECT product_id FROM product_outcomes WHERE outcome = 'loaded')
                THEN 'orphan'
            WHEN seller_id IS NOT NULL AND seller_id NOT IN (
                SELECT seller_id FROM seller_outcomes WHERE outcome = 'loaded')
                THEN 'orphan'
            ELSE 'loaded'
       END AS outcome
FROM accepted_items
