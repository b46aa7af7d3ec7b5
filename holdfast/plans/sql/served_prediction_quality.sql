-- uses: calls
WITH served AS (
    SELECT log_date, p,
           CASE WHEN customer_id IN (SELECT customer_id FROM subscribers WHERE churn = 'Yes') THEN 1
                WHEN customer_id IN (SELECT customer_id FROM subscribers WHERE churn = 'No') THEN 0
           END AS y
    FROM calls WHERE p IS NOT NULL),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM served WINDOW rising AS (PARTITION BY log_date, y IS NULL ORDER BY p))
SELECT log_date, count(*) AS predictions, count(y) AS labelled,
       coalesce((avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0), 0)
           AS roc_auc,
       coalesce(avg(y) FILTER (p > 0.5), 0) AS precision_score,
       coalesce(avg((p > 0.5)::INT) FILTER (y = 1), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
           AS f1_score,
       avg((p - y) ** 2) AS brier_score
FROM ranked GROUP BY log_date
