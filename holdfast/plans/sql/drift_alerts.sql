-- uses: readings
WITH per_request AS (
    SELECT epoch_us(received_at) AS micros, count(*) AS checks, sum(has_drifted::INT) AS detections
    FROM readings WHERE is_checked GROUP BY request_no, received_at),
true_ticks AS (
    SELECT tick, sum(detections) / sum(checks) AS share,
           tick - 15 * row_number() OVER (ORDER BY tick) AS streak
    FROM (SELECT *, 15 * ((micros + 14999999) // 15000000) + unnest(range(0, 300, 15)) AS tick
          FROM per_request)
    GROUP BY tick HAVING share > 0.05)
SELECT 'DriftDetected' AS alert_name, epoch_ms(1000 * min(tick)) AS active_from,
       epoch_ms(1000 * (min(tick) + 600)) AS firing_from, epoch_ms(1000 * max(tick)) AS last_active,
       max(share) AS peak_value, 'warning' AS severity
FROM true_ticks GROUP BY streak HAVING max(tick) - min(tick) >= 600
