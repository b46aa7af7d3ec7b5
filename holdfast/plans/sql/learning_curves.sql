-- uses: step_values
SELECT experiment_name, metric_name, step_no, count(*) AS run_count, avg(x) AS mean_value,
       stddev_pop(x) AS std_value
FROM step_values JOIN experiment_runs USING (run_id)
WHERE run_status = 'FINISHED' AND x IS NOT NULL
  AND metric_name IN ('train_loss', 'val_loss', 'val_f1', 'val_auc')
GROUP BY ALL
