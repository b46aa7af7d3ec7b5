-- uses: calls, scores
SELECT *, positive_rate / nullif(baseline_rate, 0) - 1 AS relative_shift,
       CASE WHEN abs(relative_shift) > 0.15 THEN 'CRITICAL'
            WHEN abs(relative_shift) > 0.10 THEN 'WARNING'
            WHEN relative_shift IS NOT NULL THEN 'OK' END AS severity
FROM (SELECT log_date, count(*) AS predictions, avg(p) AS mean_probability,
             stddev_samp(p) AS std_probability, avg((p > 0.5)::INT) AS positive_rate,
             (SELECT avg((s.p > 0.5)::INT) FROM scores AS s WHERE model_name = 'mlp')
                 AS baseline_rate
      FROM calls WHERE p IS NOT NULL GROUP BY log_date)
