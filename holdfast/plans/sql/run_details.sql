-- uses: finals
SELECT run_id, 'param' AS entry_kind, param_name AS entry_name, experiment_name, run_status,
       param_value, NULL::DOUBLE AS metric_value
FROM experiment_runs JOIN run_params USING (run_id)
UNION ALL
SELECT run_id, 'metric', metric_name, experiment_name, run_status, NULL, x FROM finals
