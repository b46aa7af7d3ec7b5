-- uses: call_ticks
SELECT epoch_ms(1000 * tick) AS window_end, count(*) AS request_count,
       avg((status_code LIKE '2__')::INT) AS share_2xx,
       avg((status_code LIKE '4__')::INT) AS share_4xx,
       avg((status_code LIKE '5__')::INT) AS share_5xx
FROM call_ticks WHERE tick % 60 = 0 AND status_code IS NOT NULL GROUP BY ALL
