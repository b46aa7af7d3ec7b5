-- uses: calls
SELECT *, cumulative_count - lag(cumulative_count, 1, 0) OVER (ORDER BY bucket_no) AS bucket_count
FROM (SELECT i::INT AS bucket_no, i / 20 AS upper_bound, count(p) AS cumulative_count
      FROM range(21) AS buckets(i) LEFT JOIN calls ON p <= i / 20 GROUP BY i)
