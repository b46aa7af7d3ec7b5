SELECT experiment_name,
       list_filter(['dummy', 'mlp', 'logistic'],
                   lambda word: contains(lower(experiment_name), word)) AS families,
       count(*) AS run_count, count(*) FILTER (run_status = 'FINISHED') AS finished_runs,
       count(*) FILTER (run_status IN ('FAILED', 'KILLED')) AS stopped_runs,
       min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms
FROM experiment_runs GROUP BY experiment_name
