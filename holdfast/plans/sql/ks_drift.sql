-- uses: typed, readings
WITH samples AS (
    SELECT feature, x, 1 AS trained
    FROM (UNPIVOT (SELECT tenure::DOUBLE AS tenure, monthly_charges, total_charges
                   FROM typed WHERE is_clean)
          ON COLUMNS(*) INTO NAME feature VALUE x)
    UNION ALL
    SELECT feature, x, 0 FROM readings WHERE is_measure),
steps AS (
    SELECT feature, sum(trained) OVER whole AS n, sum(1 - trained) OVER whole AS m,
           sum(trained) OVER upto AS n_upto, sum(1 - trained) OVER upto AS m_upto
    FROM samples WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)),
distances AS (
    SELECT feature, n::BIGINT AS training_count, m::BIGINT AS request_count,
           max(abs(n_upto / n - m_upto / m)) AS ks_statistic,
           ks_statistic * sqrt(n * m / (n + m)) AS z
    FROM steps WHERE n > 0 AND m > 0 GROUP BY feature, n, m)
SELECT * EXCLUDE (z),
       if(z = 0, 1, greatest(1e-9, 2 * list_sum(list_transform(
           range(1, 10000), lambda k: (-1) ** (k - 1) * exp(-2 * k * k * z * z))))) AS p_value,
       p_value < 0.05 AS has_drift
FROM distances
