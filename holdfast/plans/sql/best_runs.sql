-- uses: finals
WITH finished AS (FROM finals WHERE run_status = 'FINISHED'),
contenders AS (
    SELECT 'experiment' AS scope_kind, experiment_name AS scope_name, * FROM finished
    QUALIFY metric_name = if(bool_or(metric_name = 'f1_score') OVER (PARTITION BY experiment_name),
                             'f1_score', 'test_f1_score')
    UNION ALL
    SELECT 'family', * FROM (SELECT unnest(['mlp', 'logistic']) AS family, * FROM finished)
    WHERE contains(lower(experiment_name), family) AND metric_name = 'test_roc_auc')
SELECT scope_kind, scope_name, metric_name, run_id, coalesce(run_name, 'N/A') AS run_name,
       x AS metric_value
FROM contenders
QUALIFY row_number() OVER (PARTITION BY scope_kind, scope_name ORDER BY x DESC, run_id) = 1
