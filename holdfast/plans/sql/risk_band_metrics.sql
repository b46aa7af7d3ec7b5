-- uses: scores
SELECT model_name, ['Low', 'Medium', 'High'][b] AS risk_band,
       count(*) FILTER (band = b) AS row_count, avg((band = b)::INT) AS row_share,
       coalesce(avg(y) FILTER (band = b), 0) AS churn_rate,
       coalesce(avg((band = b)::INT) FILTER (y = 1), 0) AS capture_rate,
       coalesce(avg((band >= b)::INT) FILTER (y = 1), 0) AS cumulative_capture
FROM (SELECT *, CASE WHEN p < 0.3e0 THEN 1 WHEN p < 0.6e0 THEN 2 ELSE 3 END AS band,
             unnest([1, 2, 3]) AS b
      FROM scores)
GROUP BY model_name, b
