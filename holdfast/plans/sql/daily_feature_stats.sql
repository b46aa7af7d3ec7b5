-- uses: readings
SELECT request_date, feature, count(*) AS value_count, avg(x) AS mean_value,
       median(x) AS median_value, stddev_samp(x) AS std_value
FROM readings WHERE is_measure GROUP BY ALL
