-- uses: sweep
SELECT model_name, threshold, total_cost, false_negatives, false_positives, precision_score,
       recall_score, f1_score
FROM sweep QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY total_cost, threshold) = 1
