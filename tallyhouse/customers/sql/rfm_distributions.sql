-- People per number of orders, for its 20 smallest values, and per value of each score.
SELECT metric, metric_value, count(*) AS customer_count
FROM (SELECT unnest(['frequency', 'r_score', 'f_score', 'm_score']) AS metric,
             unnest([frequency, r_score, f_score, m_score]) AS metric_value
      FROM rfm_segments)
GROUP BY metric, metric_value
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY metric_value) <= 20
ORDER BY metric, metric_value
