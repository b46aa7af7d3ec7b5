-- uses: readable
-- Each non-null feature of a readable request, and how it compares with the baseline.
SELECT request_no, replica_name, received_at, received_at::DATE AS request_date, name AS feature,
       is_measure, content, CASE WHEN is_measure THEN try_cast(content AS DOUBLE) END AS x,
       b.feature IS NOT NULL AS is_checked,
       is_checked AND CASE
           WHEN is_measure THEN coalesce(x < min_value OR x > max_value, false)
           ELSE NOT coalesce(
               list_contains(list_transform(categories, lambda c: c.category), content), false)
           END AS has_drifted
FROM readable JOIN members USING (request_no)
LEFT JOIN drift_baseline AS b ON b.feature = name
WHERE is_feature AND content IS NOT NULL
