-- uses: scores
WITH points AS (
    SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, p AS threshold,
           (sum(y) OVER falling)::BIGINT AS tp, (sum(1 - y) OVER falling)::BIGINT AS fp
    FROM scores WINDOW falling AS (PARTITION BY model_name ORDER BY p DESC)
    UNION ALL
    SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM scores)
SELECT *, fp / nullif(max(fp) OVER model, 0) AS false_positive_rate,
       tp / nullif(max(tp) OVER model, 0) AS true_positive_rate,
       coalesce(tp / nullif(tp + fp, 0), 1) AS precision_score
FROM points WINDOW model AS (PARTITION BY model_name)
