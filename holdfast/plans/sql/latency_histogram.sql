-- uses: calls
SELECT http_method, url_path, bucket_no, upper_ms,
       count(*) FILTER (upper_ms IS NULL OR ms <= upper_ms) AS cumulative_count,
       count(*) AS call_count, sum(ms) AS latency_sum_ms
FROM (SELECT *, unnest(range(1, 16))::INT AS bucket_no,
             unnest([5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000, NULL])
                 AS upper_ms
      FROM calls WHERE ms IS NOT NULL)
GROUP BY ALL
