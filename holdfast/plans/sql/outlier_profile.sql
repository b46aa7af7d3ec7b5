-- uses: profiled_values
WITH placed AS (
    SELECT *, abs(x - avg(x) OVER f) > 3 * stddev_pop(x) OVER f AND min(x) OVER f < max(x) OVER f
                  AS is_extreme,
           quantile_cont(x, 0.25) OVER f AS q1, quantile_cont(x, 0.75) OVER f AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_fenced
    FROM profiled_values WHERE feature <> 'service_count' WINDOW f AS (PARTITION BY feature))
SELECT feature, count(*) AS value_count, count(*) FILTER (is_extreme) AS z_outliers,
       100 * avg(is_extreme::INT) AS z_outlier_pct, min(q1) AS q1_value, median(x) AS median_value,
       min(q3) AS q3_value, min(x) FILTER (is_fenced) AS low_whisker,
       max(x) FILTER (is_fenced) AS high_whisker, count(*) FILTER (NOT is_fenced) AS box_outliers
FROM placed GROUP BY feature
