-- The constant prediction that the waiting time model has to beat.
SELECT median(wait_seconds / 86400) AS median_days
FROM period_orders
WHERE delivered < '2018-05-01'
