-- uses: readings
SELECT feature, content AS category, count(*) AS request_count,
       count(*) / max(feature_count) AS request_share, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY feature) AS feature_count FROM readings)
WHERE has_drifted AND NOT is_measure
GROUP BY ALL
