-- uses: finals
-- The finished runs, with their parameters and final metrics as maps.
SELECT r.*, params, metrics
FROM experiment_runs AS r
LEFT JOIN (SELECT run_id, map_from_entries(list((param_name, param_value))) AS params
           FROM run_params GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, map_from_entries(list((metric_name, x))) AS metrics
           FROM finals GROUP BY run_id) USING (run_id)
WHERE run_status = 'FINISHED'
