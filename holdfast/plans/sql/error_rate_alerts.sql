-- uses: call_ticks
WITH checks AS (
    SELECT tick, unnest([share_5xx, share_4xx]) AS share,
           unnest(['HighErrorRate5xx', 'HighErrorRate4xx']) AS alert_name,
           unnest([120, 300]) AS hold, unnest(['critical', 'warning']) AS severity
    FROM (SELECT tick, avg((status_code LIKE '5__')::INT) AS share_5xx,
                 avg((status_code LIKE '4__')::INT) AS share_4xx
          FROM call_ticks GROUP BY tick)),
true_ticks AS (
    SELECT *, tick - 15 * row_number() OVER (PARTITION BY alert_name ORDER BY tick) AS streak
    FROM checks WHERE share > 0.01)
SELECT alert_name, epoch_ms(1000 * min(tick)) AS active_from,
       epoch_ms(1000 * (min(tick) + hold)) AS firing_from,
       epoch_ms(1000 * max(tick)) AS last_active, max(share) AS peak_value, severity
FROM true_ticks GROUP BY alert_name, hold, severity, streak HAVING max(tick) - min(tick) >= hold
