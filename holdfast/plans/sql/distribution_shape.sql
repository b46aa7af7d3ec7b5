-- uses: profiled_values
SELECT feature, count(*) AS value_count,
       CASE WHEN count(*) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END
           AS skew_value,
       CASE WHEN count(*) < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(x) END
           AS kurtosis_value,
       CASE WHEN abs(skew_value) < 0.5 THEN 'normal' WHEN skew_value > 0 THEN 'right_skewed'
            WHEN skew_value < 0 THEN 'left_skewed' END AS shape_label
FROM profiled_values GROUP BY feature
