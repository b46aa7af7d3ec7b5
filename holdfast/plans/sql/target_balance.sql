-- uses: typed
SELECT churn, row_count, 100 * row_count / sum(row_count) OVER () AS share_pct,
       min(row_count) OVER () / max(row_count) OVER () AS balance_ratio,
       balance_ratio < 0.5 AS is_imbalanced,
       count(*) OVER () > 1 AND bool_or(churn = 'Yes') OVER () AS is_trainable
FROM (SELECT churn, count(*) AS row_count FROM typed WHERE is_complete GROUP BY churn)
