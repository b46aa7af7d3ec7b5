-- uses: finished_runs
SELECT run_id, experiment_name, coalesce(run_name, 'N/A') AS run_name,
       coalesce(strftime(epoch_ms(start_ms), '%Y-%m-%d %H:%M:%S'), 'N/A') AS start_time,
       coalesce(cardinality(params), 0)::BIGINT AS param_count,
       coalesce(cardinality(metrics), 0)::BIGINT AS metric_count,
       params['strategy'] AS param_strategy, params['model_type'] AS param_model_type,
       metrics['f1_score'] AS metric_f1_score, metrics['test_f1_score'] AS metric_test_f1_score,
       metrics['val_f1'] AS metric_val_f1, metrics['roc_auc'] AS metric_roc_auc,
       metrics['test_roc_auc'] AS metric_test_roc_auc, metrics['accuracy'] AS metric_accuracy,
       metrics['test_accuracy'] AS metric_test_accuracy, metrics['precision'] AS metric_precision,
       metrics['recall'] AS metric_recall, metrics['pr_auc'] AS metric_pr_auc,
       metrics['test_pr_auc'] AS metric_test_pr_auc
FROM finished_runs
