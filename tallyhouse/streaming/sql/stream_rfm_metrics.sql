-- Once all orders have arrived, the streamed metrics are those of the batch job.
SELECT *
FROM rfm_metrics
