-- uses: scores
-- Each model's confusion matrix, quality and cost. The ROC area is the rank-sum statistic.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(y) OVER (PARTITION BY model_name ORDER BY p DESC) AS precision_here
    FROM scores WINDOW rising AS (PARTITION BY model_name ORDER BY p))
SELECT model_name, count(*) AS n, count(DISTINCT y) = 2 AS has_both,
       count(*) FILTER (y = 0 AND p <= 0.5) AS tn, count(*) FILTER (y = 0 AND p > 0.5) AS fp,
       count(*) FILTER (y = 1 AND p <= 0.5) AS fn, count(*) FILTER (y = 1 AND p > 0.5) AS tp,
       (tp + tn) / n AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       if(has_both, (avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / sum(1 - y), 0) AS roc_auc,
       if(has_both, avg(precision_here) FILTER (y = 1), 0) AS pr_auc,
       if(has_both, avg((p - y) ** 2), 0.25) AS brier_score,
       500 * fn + 50 * fp AS total_cost
FROM ranked GROUP BY model_name
