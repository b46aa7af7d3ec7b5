-- uses: profiled_values
WITH ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM profiled_values GROUP BY feature),
bins AS (
    SELECT feature, i::INT AS bin_no, low + i * ((high - low) / 30) AS lower_edge,
           if(i = 29, high, low + (i + 1) * ((high - low) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(30)) AS i FROM ranges))
SELECT feature, bin_no, lower_edge, upper_edge,
       count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin_no = 29)) AS row_count
FROM bins JOIN profiled_values USING (feature) GROUP BY ALL
