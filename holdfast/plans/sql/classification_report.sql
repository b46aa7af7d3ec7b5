-- uses: scores
WITH classes AS (
    SELECT model_name, 'class_' || c AS entry_name,
           coalesce(avg((y = c)::INT) FILTER (guess = c), 0) AS precision_score,
           coalesce(avg((guess = c)::INT) FILTER (y = c), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score
                    / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (y = c) AS support
    FROM (SELECT *, (p > 0.5)::INT AS guess, unnest([0, 1]) AS c FROM scores)
    GROUP BY model_name, c)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(COLUMNS('_score$')), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(COLUMNS('_score$') * support) / sum(support),
       sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', avg(((p > 0.5) = (y = 1))::INT) AS share, share, share, count(*)
FROM scores GROUP BY model_name
