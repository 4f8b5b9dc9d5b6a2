-- The first step of cleaning, loading or reporting that leaves each raw item out.
SELECT raw.line_no, (raw.price + raw.freight_value)::DOUBLE AS item_value,
       CASE WHEN raw.order_id IS NULL OR raw.order_item_id IS NULL THEN 'null_key'
            WHEN raw.line_no > min(raw.line_no) OVER (PARTITION BY raw.order_id, raw.order_item_id)
                THEN 'repeat'
            WHEN raw.price < 0 OR raw.freight_value < 0 THEN 'negative_amount'
            WHEN loading.outcome <> 'loaded' THEN loading.outcome
            WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN raw.order_id NOT IN (SELECT order_id FROM period_orders) THEN 'out_of_period'
            WHEN customer_id IS NULL THEN 'no_customer'
            ELSE 'reported'
       END AS outcome
FROM raw_order_items AS raw
LEFT JOIN item_outcomes AS loading USING (order_id, order_item_id)
LEFT JOIN clean_orders USING (order_id)
