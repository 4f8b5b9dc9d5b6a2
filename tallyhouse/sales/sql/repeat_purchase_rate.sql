-- The share of people with several delivered orders.
SELECT count(*) AS total_customers, sum((placed > 1)::INT)::BIGINT AS repeat_customers,
       (20000 * repeat_customers + total_customers) // nullif(2 * total_customers, 0) / 100
           AS repeat_purchase_rate_pct
FROM (SELECT count(*) AS placed
      FROM delivered_orders
      JOIN clean_customers USING (customer_id)
      GROUP BY customer_unique_id)
