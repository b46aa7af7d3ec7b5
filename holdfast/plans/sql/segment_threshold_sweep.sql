-- uses: segment_scores
SELECT model_name, segment_feature, segment_value, i::INT AS threshold_no, round(t, 2) AS threshold,
       count(*) FILTER (y = 0 AND p >= t) AS false_positives,
       count(*) FILTER (y = 1 AND p < t) AS false_negatives,
       avg(((p >= t) = (y = 1))::INT) AS accuracy,
       coalesce(avg(y) FILTER (p >= t), 0) AS precision_score,
       coalesce(avg((p >= t)::INT) FILTER (y = 1), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
           AS f1_score,
       500 * false_negatives AS cost_false_negatives, 50 * false_positives AS cost_false_positives,
       cost_false_negatives + cost_false_positives AS total_cost
FROM (SELECT *, 0.05e0 + i * 0.05e0 AS t
      FROM (SELECT *, unnest(range(19)) AS i FROM segment_scores))
GROUP BY model_name, segment_feature, segment_value, i, t
