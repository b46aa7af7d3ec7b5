-- uses: bucket_quantiles
SELECT epoch_ms(1000 * tick) AS window_end, n AS request_count,
       max(quantile_ms) FILTER (q = 0.5e0) AS p50_ms,
       max(quantile_ms) FILTER (q = 0.95e0) AS p95_ms,
       max(quantile_ms) FILTER (q = 0.99e0) AS p99_ms
FROM bucket_quantiles WHERE tick % 60 = 0 GROUP BY ALL
