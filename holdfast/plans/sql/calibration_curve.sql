-- uses: scores
SELECT model_name, len(list_filter(range(1, 10), lambda i: i * 0.1e0 < p))::INT AS bin_no,
       count(*) AS row_count, avg(p) AS mean_probability, avg(y) AS churn_rate
FROM scores GROUP BY ALL
