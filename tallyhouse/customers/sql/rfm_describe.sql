-- Summary statistics of the three metrics and the combined score.
SELECT metric, count(figure) AS value_count, avg(figure) AS mean_value,
       stddev_samp(figure) AS std_value, min(figure) AS min_value,
       quantile_cont(figure, 0.25) AS p25, quantile_cont(figure, 0.5) AS p50,
       quantile_cont(figure, 0.75) AS p75, max(figure) AS max_value
FROM (SELECT unnest(['recency', 'frequency', 'monetary', 'rfm_combined']) AS metric)
LEFT JOIN (SELECT unnest(['recency', 'frequency', 'monetary', 'rfm_combined']) AS metric,
                  unnest([recency, frequency, monetary, rfm_combined]) AS figure
           FROM rfm_segments) USING (metric)
GROUP BY metric
