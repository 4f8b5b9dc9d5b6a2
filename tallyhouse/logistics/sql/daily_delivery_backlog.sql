-- Each day's orders bought, delivered, open at its end and overdue, counted day by day.
SELECT dawn::DATE AS day,
       count(*) FILTER (purchased >= dawn) AS purchased_orders,
       count(*) FILTER (delivered < midnight) AS delivered_orders,
       count(*) FILTER (delivered >= midnight) AS open_orders,
       count(*) FILTER (delivered >= midnight AND estimated < midnight) AS overdue_orders
FROM (SELECT dawn, dawn + INTERVAL 1 DAY AS midnight
      FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-09-01', INTERVAL 1 DAY) AS days(dawn))
LEFT JOIN period_orders ON purchased < midnight AND delivered >= dawn
GROUP BY dawn
