-- uses: segment_scores
SELECT model_name, segment_feature, segment_value,
       round(first(t ORDER BY price, t), 2) AS threshold,
       min(price) AS total_cost, min(price) FILTER (t = 0.5) AS default_cost
FROM (
    SELECT model_name, segment_feature, segment_value, t,
           500 * count(*) FILTER (y = 1 AND p < t) + 50 * count(*) FILTER (y = 0 AND p >= t)
               AS price
    FROM (SELECT *, 0.05e0 + unnest(range(19)) * 0.05e0 AS t FROM segment_scores)
    GROUP BY ALL)
GROUP BY ALL
