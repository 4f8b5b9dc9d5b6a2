-- Each person's recency, frequency and monetary value.
SELECT customer_unique_id, max(purchased) AS last_purchase_date,
       date_sub('day', max(purchased),
                (SELECT max(purchased) + INTERVAL 1 DAY FROM valued_orders))::INT AS recency,
       count(*) AS frequency, coalesce(sum(order_value), 0)::DOUBLE AS monetary
FROM valued_orders
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
