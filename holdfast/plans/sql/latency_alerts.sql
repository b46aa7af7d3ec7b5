-- uses: bucket_quantiles
WITH rules (q, alert_name, bound, severity) AS (
    VALUES (0.95e0, 'HighLatencyP95', 500, 'warning'),
           (0.99e0, 'HighLatencyP99', 2000, 'critical')),
true_ticks AS (
    SELECT *, tick - 15 * row_number() OVER (PARTITION BY alert_name ORDER BY tick) AS streak
    FROM bucket_quantiles JOIN rules USING (q) WHERE quantile_ms > bound)
SELECT alert_name, epoch_ms(1000 * min(tick)) AS active_from,
       epoch_ms(1000 * (min(tick) + 300)) AS firing_from,
       epoch_ms(1000 * max(tick)) AS last_active, max(quantile_ms) AS peak_value, severity
FROM true_ticks GROUP BY alert_name, severity, streak HAVING max(tick) - min(tick) >= 300
