-- uses: finished_runs
SELECT scope_kind, scope_name, count(*) AS run_count,
       avg(metrics['train_loss']) AS train_loss_mean, avg(metrics['val_loss']) AS val_loss_mean,
       avg(loss_gap) AS loss_gap_mean, stddev_pop(loss_gap) AS loss_gap_std,
       avg(auc_gap) AS auc_gap_mean, stddev_pop(auc_gap) AS auc_gap_std,
       CASE WHEN auc_gap_mean IS NULL OR loss_gap_mean IS NULL THEN 'insufficient'
            WHEN auc_gap_mean < 0.01 AND loss_gap_mean < 0.05 THEN 'minimal'
            WHEN auc_gap_mean > 0.02 OR loss_gap_mean > 0.1 THEN 'suspected'
            ELSE 'mild' END AS diagnosis
FROM (SELECT metrics, metrics['val_loss'] - metrics['train_loss'] AS loss_gap,
             metrics['val_auc'] - metrics['test_roc_auc'] AS auc_gap,
             unnest(['experiment', 'family']) AS scope_kind,
             unnest([experiment_name, 'mlp']) AS scope_name
      FROM finished_runs
      WHERE experiment_name ILIKE '%mlp%' AND metrics['test_roc_auc'] IS NOT NULL)
GROUP BY scope_kind, scope_name
