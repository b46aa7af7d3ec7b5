-- uses: readings
WITH per_request AS (
    SELECT 60 * ((epoch_us(received_at) + 59999999) // 60000000) AS first_tick,
           count(*) AS checked, count(*) FILTER (has_drifted) AS drifted
    FROM readings WHERE is_checked GROUP BY request_no, received_at)
SELECT epoch_ms(1000 * tick) AS window_end, sum(checked)::BIGINT AS checks,
       sum(drifted)::BIGINT AS detections, detections / checks AS drift_share,
       detections > 0 AS has_drift,
       (SELECT sum(drifted) FROM per_request WHERE first_tick <= tick)::BIGINT AS total_detections,
       count(*) AS request_count, avg((drifted > 0)::INT) AS request_share,
       CASE WHEN request_share > 0.15 THEN 'CRITICAL' WHEN request_share > 0.05 THEN 'WARNING'
            ELSE 'OK' END AS severity
FROM (SELECT checked, drifted, first_tick + unnest(range(0, 300, 60)) AS tick FROM per_request)
GROUP BY tick
