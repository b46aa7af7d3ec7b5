-- uses: scores
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           abs(avg(y - p) OVER (PARTITION BY model_name, week_start, bin_no)) AS gap
    FROM (SELECT *, date_trunc('week', score_date)::DATE AS week_start,
                 len(list_filter(range(1, 10), lambda i: i * 0.1e0 <= p)) AS bin_no
          FROM scores)
    WINDOW rising AS (PARTITION BY model_name, week_start ORDER BY p))
SELECT model_name, week_start, count(*) AS row_count,
       coalesce((avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0), 0)
           AS roc_auc,
       coalesce(2 * sum(y) FILTER (p >= 0.5) / (sum(y) + count(*) FILTER (p >= 0.5)), 0)
           AS f1_score,
       avg((p - y) ** 2) AS brier_score, avg(gap) AS ece,
       CASE WHEN roc_auc < 0.72 OR f1_score < 0.50 THEN 'CRITICAL'
            WHEN roc_auc < 0.78 OR f1_score < 0.55 THEN 'WARNING' ELSE 'OK' END AS severity
FROM ranked GROUP BY model_name, week_start
