-- uses: readings
SELECT request_no, (count(*) FILTER (is_checked))::INT AS checked_features,
       (count(*) FILTER (has_drifted))::INT AS drift_score, drift_score > 0 AS drift_detected,
       coalesce(list(feature ORDER BY feature) FILTER (has_drifted), []) AS drifted_features
FROM readable LEFT JOIN readings USING (request_no) GROUP BY request_no
