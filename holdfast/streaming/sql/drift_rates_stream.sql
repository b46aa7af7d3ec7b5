-- uses: readings
SELECT epoch_ms(60000 * minute_no) AS window_end, feature, count(*) AS checks,
       count(*) FILTER (has_drifted) AS detections, detections / checks AS drift_share,
       detections / 300 AS detections_per_second, detections > 0 AS has_drift
FROM (SELECT *, (epoch_us(received_at) + 59999999) // 60000000 + unnest(range(5)) AS minute_no
      FROM readings WHERE is_checked)
GROUP BY minute_no, feature
