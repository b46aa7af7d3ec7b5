-- uses: step_values
-- Each known run's metrics at their highest step.
SELECT r.*, metric_name, x
FROM (FROM step_values QUALIFY step_no = max(step_no) OVER (PARTITION BY run_id, metric_name))
JOIN experiment_runs AS r USING (run_id)
WHERE x IS NOT NULL
