SELECT experiment_name, selector, run_id, run_name, run_status, start_ms
FROM (SELECT *, unnest(['latest', 'most_frequent', 'stratified', 'uniform']) AS selector
      FROM experiment_runs)
WHERE selector = 'latest' OR (experiment_name ILIKE '%dummy%' AND run_name = 'dummy_' || selector)
QUALIFY row_number() OVER (
    PARTITION BY experiment_name, selector ORDER BY start_ms DESC NULLS LAST, run_id) = 1
