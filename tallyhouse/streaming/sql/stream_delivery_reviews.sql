-- The deliveries with the reviews answered within 14 days, once both streams have arrived.
SELECT update_id, order_id, order_delivered_customer_date, review_id, review_score,
       review_answer_timestamp,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)
           AND review_score <= 2 AS is_alert
FROM distinct_updates
JOIN clean_reviews USING (order_id)
WHERE order_status = 'delivered'
  AND review_answer_timestamp
      BETWEEN order_delivered_customer_date AND order_delivered_customer_date + INTERVAL 14 DAY
