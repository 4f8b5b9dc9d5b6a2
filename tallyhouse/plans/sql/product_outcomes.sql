-- What becomes of each cleaned product when the warehouse is loaded.
SELECT *,
       CASE WHEN length(product_id) > 40
                THEN 'too_long'
            ELSE 'loaded'
       END AS outcome
FROM clean_products
