-- uses: scores
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY p DESC, score_id) AS place,
           count(*) OVER (PARTITION BY model_name) AS n
    FROM scores)
SELECT model_name, cutoff_name, count(*) FILTER (place <= k) AS selected_rows,
       count(*) FILTER (place <= k AND y = 1) AS churners_found,
       coalesce(avg(y) FILTER (place <= k), 0) AS precision_score,
       coalesce(avg((place <= k)::INT) FILTER (y = 1), 0) AS recall_score
FROM (SELECT *, unnest([100, 250, 500, n // 20, n // 10, n // 5]) AS k,
             'top_' || unnest(['100', '250', '500', '5pct', '10pct', '20pct']) AS cutoff_name
      FROM ranked)
GROUP BY ALL
