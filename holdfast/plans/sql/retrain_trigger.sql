-- uses: daily_psi, scores
WITH days AS (
    SELECT received_at::DATE AS request_date,
           avg((request_no IN (SELECT request_no FROM readings WHERE has_drifted))::INT)
               AS drifted_share
    FROM readable GROUP BY ALL),
ranked AS (
    SELECT request_date, y, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM days JOIN scores ON score_date BETWEEN request_date - 6 AND request_date
    WHERE model_name = 'mlp'
    WINDOW rising AS (PARTITION BY request_date ORDER BY p)),
areas AS (
    SELECT request_date,
           (avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS roc_auc
    FROM ranked GROUP BY request_date)
SELECT *, CASE WHEN max_psi > 0.25 OR roc_auc < 0.72 THEN 'retrain'
               WHEN drifted_share > 0.15 THEN 'investigate' ELSE 'keep' END AS decision
FROM days
LEFT JOIN (SELECT request_date, max(psi) AS max_psi FROM daily_psi GROUP BY ALL)
    USING (request_date)
LEFT JOIN areas USING (request_date)
