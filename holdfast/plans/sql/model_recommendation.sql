-- uses: model_figures
SELECT * EXCLUDE (area_gain, cost_gain),
       CASE WHEN area_gain IS NULL THEN 'insufficient'
            WHEN area_gain > 0 AND cost_gain > 0 THEN 'mlp'
            WHEN area_gain <= 0 AND cost_gain <= 0 THEN 'logistic'
            ELSE 'case_by_case' END AS recommendation
FROM (
    SELECT first(model_name ORDER BY roc_auc DESC, model_name) AS best_roc_model,
           max(roc_auc) AS best_roc_auc,
           first(model_name ORDER BY f1_score DESC, model_name) AS best_f1_model,
           max(f1_score) AS best_f1_score,
           first(model_name ORDER BY total_cost / n, model_name) AS cheapest_model,
           min(total_cost / n) AS lowest_cost_per_row,
           max(roc_auc) FILTER (model_name = 'mlp')
               - max(roc_auc) FILTER (model_name = 'logistic') AS area_gain,
           max(total_cost / n) FILTER (model_name = 'logistic')
               - max(total_cost / n) FILTER (model_name = 'mlp') AS cost_gain
    FROM model_figures WHERE has_both)
