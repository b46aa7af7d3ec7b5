-- uses: finished_runs
WITH quality AS (
    SELECT *, unnest(['accuracy', 'precision', 'recall', 'f1_score', 'roc_auc', 'pr_auc',
                      'brier_score']) AS name
    FROM finished_runs),
folds AS (
    SELECT *, unnest(['_mean', '_std']) AS figure
    FROM (SELECT *, 'cv_' || unnest(['accuracy', 'f1', 'precision', 'recall', 'roc_auc']) AS name
          FROM finished_runs)),
figures AS (
    SELECT 'dummy' AS report_section, params['strategy'] AS group_name, name AS metric_name,
           metrics[name] AS x
    FROM quality WHERE experiment_name ILIKE '%dummy%'
    UNION ALL
    SELECT 'test', family, 'test_' || name, metrics['test_' || name]
    FROM (SELECT *, unnest(['mlp', 'logistic']) AS family FROM quality)
    WHERE contains(lower(experiment_name), family) AND metrics['test_roc_auc'] IS NOT NULL
    UNION ALL
    SELECT 'cv', 'logistic', name || figure,
           coalesce(metrics[name || figure],
                    if(name = 'cv_f1', metrics['cv_f1_score' || figure], NULL))
    FROM folds WHERE experiment_name ILIKE '%logistic%')
SELECT report_section, group_name, metric_name, count(*) AS run_count, avg(x) AS mean_value,
       if(count(*) > 1, stddev_pop(x), NULL) AS std_value, min(x) AS min_value,
       median(x) AS median_value, max(x) AS max_value
FROM figures WHERE x IS NOT NULL AND group_name IS NOT NULL GROUP BY ALL
