-- uses: call_ticks
-- Prediction latency quantiles at each tick, interpolated within histogram buckets.
WITH buckets AS (
    SELECT tick, low, high, count(*) AS n, count(*) FILTER (ms <= high) AS upto,
           count(*) FILTER (ms <= low AND low > 0) AS below
    FROM (SELECT tick, ms,
                 unnest([0, 5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500]) AS low,
                 unnest([5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000])
                     AS high
          FROM call_ticks WHERE url_path = '/predict' AND ms IS NOT NULL)
    GROUP BY ALL)
SELECT tick, n, q,
       coalesce(arg_min(low + (high - low) * (q * n - below) / nullif(upto - below, 0), high)
                    FILTER (upto >= q * n), 10000) AS quantile_ms
FROM (SELECT *, unnest([0.5e0, 0.95e0, 0.99e0]) AS q FROM buckets)
GROUP BY ALL
