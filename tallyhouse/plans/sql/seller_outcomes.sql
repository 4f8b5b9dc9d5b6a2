-- What becomes of each cleaned seller when the warehouse is loaded.
SELECT *,
       CASE WHEN length(seller_id) > 40 OR length(seller_state) > 2
                THEN 'too_long'
            ELSE 'loaded'
       END AS outcome
FROM clean_sellers
