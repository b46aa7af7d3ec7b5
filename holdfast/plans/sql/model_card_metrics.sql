-- uses: finished_runs
WITH sections (card_section, pattern) AS (
    VALUES ('primary_metrics', 'accuracy|precision|recall|f1_score|roc_auc|pr_auc|brier_score'),
           ('calibration', 'brier_score|expected_calibration_error'),
           ('confusion_matrix', 'tn|fp|fn|tp'),
           ('cost_analysis', 'total_cost|optimal_threshold_cost|optimal_threshold_total_cost'),
           ('risk_bands', '(pct|churn_rate|capture)_(low|medium|high)'),
           ('top_k', '(?s)(precision|recall)_at_.*'))
SELECT DISTINCT run_id, card_section, entry_name,
       coalesce(metrics[entry_name], metrics['test_' || entry_name]) AS entry_value,
       coalesce(params['dataset_version'], 'unknown') AS dataset_version
FROM (SELECT *, regexp_replace(unnest(map_keys(metrics)), '^test_', '') AS entry_name
      FROM finished_runs)
JOIN sections ON regexp_full_match(entry_name, pattern)
