-- What becomes of each cleaned payment when the warehouse is loaded.
SELECT *,
       CASE WHEN length(order_id) > 40
                THEN 'too_long'
            WHEN order_id IS NOT NULL AND order_id NOT IN (
                SELECT order_id FROM order_outcomes WHERE outcome = 'loaded')
                THEN 'orphan'
            ELSE 'loaded'
       END AS outcome
FROM accepted_payments
