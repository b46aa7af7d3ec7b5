-- uses: readings, baseline_bins
-- The stability index of each measure and day.
SELECT request_date, feature, max(n) AS value_count,
       coalesce(sum((actual - expected) * ln(actual / expected)), 0) AS psi
FROM (
    SELECT request_date, feature, expected, count(*) AS n,
           greatest(avg((x BETWEEN lower_edge AND upper_edge)::INT), 1e-6) AS actual
    FROM readings LEFT JOIN baseline_bins USING (feature)
    WHERE is_measure
    GROUP BY request_date, feature, lower_edge, upper_edge, expected)
GROUP BY ALL
