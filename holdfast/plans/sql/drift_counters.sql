-- uses: readings
SELECT feature, count(*) AS checks, count(*) FILTER (has_drifted) AS detections,
       detections / checks AS drift_share
FROM readings WHERE is_checked GROUP BY feature
