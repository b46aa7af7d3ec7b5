-- uses: call_ticks
SELECT epoch_ms(1000 * tick) AS window_end, url_path, count(*) AS request_count,
       count(*) / 300 AS requests_per_second, avg(ms) AS mean_latency_ms
FROM call_ticks WHERE tick % 60 = 0 AND status_code IS NOT NULL GROUP BY ALL
