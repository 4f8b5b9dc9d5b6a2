-- The accepted payments.
SELECT * REPLACE (payment_value::DOUBLE AS payment_value)
FROM accepted_payments
