-- uses: model_figures
PIVOT (
    UNPIVOT (
        SELECT model_name, accuracy, precision_score AS "precision", recall_score AS recall,
               f1_score, roc_auc, pr_auc, brier_score, 500 * fn AS cost_false_negatives,
               50 * fp AS cost_false_positives, total_cost, total_cost / n AS normalized_cost,
               tn AS true_negatives, fp AS false_positives, fn AS false_negatives,
               tp AS true_positives
        FROM model_figures)
    ON COLUMNS(* EXCLUDE (model_name)) INTO NAME metric_name VALUE x)
ON model_name IN ('dummy_most_frequent', 'dummy_stratified', 'dummy_uniform', 'logistic', 'mlp',
                  'mlp_tuned')
USING max(x)
