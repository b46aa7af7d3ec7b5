-- uses: segment_scores
SELECT model_name, segment_feature, segment_value, count(*) AS row_count, avg(y) AS churn_rate,
       avg((p > 0.5)::INT) AS flagged_rate, coalesce(avg(y) FILTER (p > 0.5), 0) AS precision_score,
       coalesce(avg((p > 0.5)::INT) FILTER (y = 1), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
           AS f1_score
FROM segment_scores GROUP BY model_name, segment_feature, segment_value
