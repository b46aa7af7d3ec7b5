-- uses: model_figures
SELECT * EXCLUDE (n, has_both, total_cost) FROM model_figures
