-- The delivered orders of the reporting period.
SELECT *
FROM delivered_orders
WHERE purchased >= '2017-01-01' AND purchased < '2018-09-01'
