-- uses: count_windows
WITH updates AS (
    SELECT replica_name, feature, epoch_us(closed_at) AS micros,
           round(arg_max(psi, window_no), 4) AS shown
    FROM count_windows WHERE by_time GROUP BY ALL),
ticks AS (
    SELECT replica_name, feature, unnest(generate_series(first_tick, last_second, 15)) AS tick
    FROM (SELECT replica_name, feature, min(micros) // 15000000 * 15 AS first_tick,
                 (SELECT epoch_us(max(received_at)) // 1000000 FROM scoring_requests) AS last_second
          FROM updates GROUP BY replica_name, feature)),
checks AS (
    SELECT t.*, shown, unnest(['SignificantPSI', 'ModeratePSI']) AS alert_name,
           unnest([0.25e0, 0.1e0]) AS bound, unnest([60, 300]) AS hold,
           unnest(['critical', 'warning']) AS severity
    FROM ticks AS t ASOF JOIN updates AS u
      ON t.replica_name = u.replica_name AND t.feature = u.feature AND tick * 1000000 >= micros),
true_ticks AS (
    SELECT *, tick - 15 * row_number() OVER (
        PARTITION BY alert_name, replica_name, feature ORDER BY tick) AS streak
    FROM checks WHERE shown > bound)
SELECT alert_name, replica_name, feature, epoch_ms(1000 * min(tick)) AS active_from,
       epoch_ms(1000 * (min(tick) + hold)) AS firing_from,
       epoch_ms(1000 * max(tick)) AS last_active, max(shown) AS peak_value, severity
FROM true_ticks
GROUP BY alert_name, replica_name, feature, hold, severity, streak
HAVING max(tick) - min(tick) >= hold
