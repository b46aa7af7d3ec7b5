-- uses: typed
WITH measures AS (
    UNPIVOT (SELECT tenure::DOUBLE AS tenure, monthly_charges,
                    coalesce(total_charges, 0) AS total_charges FROM typed)
    ON COLUMNS(*) INTO NAME feature VALUE x),
ranges AS (
    SELECT feature, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           stddev_samp(x) AS std_value,
           if(min(x) < max(x), 0, 0.001e0 * if(min(x) = 0, 1, abs(min(x)))) AS margin,
           min(x) - margin AS low, max(x) + margin AS high
    FROM measures GROUP BY feature),
bins AS (
    SELECT *, low + i * ((high - low) / 10) - if(i = 0 AND margin = 0, 0.001e0 * (high - low), 0)
                  AS lower_edge,
           if(i = 9, high, low + (i + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS i FROM ranges)),
buckets AS (
    SELECT feature, i::VARCHAR AS bucket_name, lower_edge, upper_edge,
           count(*) FILTER (x > lower_edge AND x <= upper_edge) AS row_count,
           min_value, max_value, mean_value, std_value
    FROM bins JOIN measures USING (feature) GROUP BY ALL
    UNION ALL BY NAME
    SELECT feature, bucket_name, count(*) AS row_count
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (customer_id, tenure, monthly_charges, total_charges,
                                             churn))::VARCHAR FROM subscribers)
          ON COLUMNS(*) INTO NAME feature VALUE bucket_name)
    GROUP BY ALL)
SELECT *, row_count / (SELECT count(*) FROM subscribers) AS proportion FROM buckets
