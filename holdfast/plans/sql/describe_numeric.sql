-- uses: typed
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1_value, median(x) AS median_value,
       quantile_cont(x, 0.75) AS q3_value, max(x) AS max_value
FROM (SELECT unnest(['senior_citizen', 'tenure', 'monthly_charges', 'total_charges'])
                 AS column_name,
             unnest([senior_citizen, tenure, monthly_charges, total_charges]) AS x
      FROM typed)
GROUP BY column_name
