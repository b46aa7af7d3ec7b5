-- uses: scores
SELECT model_name, count(*) AS row_count, avg((p - y) ** 2) AS brier_score, avg(gap) AS ece
FROM (
    SELECT *, abs(avg(y - p) OVER (
        PARTITION BY model_name, len(list_filter(range(1, 10), lambda i: i * 0.1e0 <= p)))) AS gap
    FROM scores)
GROUP BY model_name
