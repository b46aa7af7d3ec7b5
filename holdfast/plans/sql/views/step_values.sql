-- The value that stands at each step of each metric.
SELECT run_id, metric_name, step_no, max(metric_value) FILTER (isfinite(metric_value)) AS x
FROM (FROM run_metrics
      QUALIFY logged_ms = max(logged_ms) OVER (PARTITION BY run_id, metric_name, step_no))
GROUP BY ALL
