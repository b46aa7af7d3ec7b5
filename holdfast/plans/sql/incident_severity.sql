-- uses: calls, count_windows
WITH hours AS (
    SELECT date_trunc('hour', called_at) AS hour_start,
           avg((status_code LIKE '5__')::INT) AS share_5xx,
           avg((status_code LIKE '4__')::INT) AS share_4xx,
           list(ms ORDER BY ms) FILTER (url_path = '/predict' AND ms IS NOT NULL) AS latencies
    FROM calls WHERE status_code IS NOT NULL GROUP BY ALL),
shifts AS (
    SELECT date_trunc('hour', closed_at) AS hour_start, max(psi) AS max_psi
    FROM count_windows WHERE by_time GROUP BY ALL)
SELECT hour_start, share_5xx, share_4xx,
       latencies[ceil(95 * len(latencies) / 100)::BIGINT] AS p95_ms,
       latencies[ceil(99 * len(latencies) / 100)::BIGINT] AS p99_ms, max_psi,
       CASE WHEN share_5xx > 0.05 THEN 'P1'
            WHEN p99_ms > 2000 OR max_psi > 0.25 THEN 'P2'
            WHEN p95_ms > 500 OR max_psi > 0.1 THEN 'P3'
            WHEN p95_ms > 300 OR p99_ms > 500 OR share_5xx > 0.001 OR share_4xx > 0.01 THEN 'P4'
            ELSE 'OK' END AS incident_class
FROM hours LEFT JOIN shifts USING (hour_start)
