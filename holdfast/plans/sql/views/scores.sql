-- The held-out scores with a probability and an outcome.
SELECT score_id, model_name, customer_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
       proba_churn AS p, true_churn AS y
FROM holdout_scores
WHERE proba_churn BETWEEN 0 AND 1 AND true_churn IN (0, 1)
