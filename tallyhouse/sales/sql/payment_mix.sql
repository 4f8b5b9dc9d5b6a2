-- Payments, amount, mean installments and share per purchase month and payment type.
SELECT order_month, method AS payment_type, count(*) AS payment_count,
       sum(payment_value)::DOUBLE AS paid_total, avg(payment_installments) AS avg_installments,
       round(10000 * paid_total)
           / nullif(100 * sum(sum(payment_value)) OVER (PARTITION BY order_month), 0)::DOUBLE
           AS pct_of_month
FROM (SELECT *, lower(trim(payment_type, (FROM white_space))) AS method FROM accepted_payments)
JOIN period_orders USING (order_id)
GROUP BY order_month, method
