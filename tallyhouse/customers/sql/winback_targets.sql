-- The lapsed valuable people, with their latest state and favourite category.
WITH latest AS (
    SELECT customer_unique_id, customer_state
    FROM valued_orders
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY purchased DESC, order_id DESC) = 1
),
favourites AS (
    SELECT customer_unique_id, coalesce(category, 'unknown') AS favourite_category
    FROM valued_orders
    JOIN accepted_items USING (order_id)
    LEFT JOIN product_categories USING (product_id)
    GROUP BY customer_unique_id, favourite_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY coalesce(sum(price), 0) DESC, favourite_category) = 1
)
SELECT customer_unique_id, segment, recency, monetary, customer_state, favourite_category
FROM rfm_segments
JOIN latest USING (customer_unique_id)
JOIN favourites USING (customer_unique_id)
WHERE segment IN ('At Risk', 'Can''t Lose Them')
