-- uses: sound_lines
WITH snapshots AS (
    SELECT * EXCLUDE (file_name, line_no, extract_date, delivered_at, line_id) REPLACE (
               CASE WHEN regexp_full_match(total_charges, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN try_cast(total_charges AS DOUBLE) END AS total_charges),
           date_trunc('month', extract_date)::DATE AS month_start
    FROM sound_lines
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month_start
        ORDER BY extract_date DESC, delivered_at DESC, line_id DESC) = 1),
used AS (
    SELECT month_start, (churn = 'Yes')::INT AS label,
           COLUMNS(* EXCLUDE (month_start, customer_id, churn))::VARCHAR
    FROM snapshots
    WHERE COLUMNS(*) IS NOT NULL AND tenure BETWEEN 0 AND 120 AND monthly_charges >= 0
      AND isfinite(total_charges) AND total_charges >= if(tenure > 1, monthly_charges, 0)
      AND [partner, dependents, phone_service, paperless_billing, churn] <@ ['Yes', 'No']),
stacked AS (
    SELECT *, avg(label) OVER (PARTITION BY month_start, feature, value) AS rate_of_value
    FROM used UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (month_start, label))))),
strengths AS (
    SELECT month_start, feature, count(*) AS customers, avg(label) AS churn_rate,
           CASE WHEN count(DISTINCT value) = 1 OR count(DISTINCT label) = 1 THEN NULL
                WHEN feature IN ('tenure', 'monthly_charges', 'total_charges')
                THEN abs(corr(try_cast(value AS DOUBLE), label))
                ELSE stddev_pop(rate_of_value) / stddev_pop(label) END AS strength
    FROM stacked GROUP BY month_start, feature)
SELECT now.*, earlier.churn_rate AS previous_churn_rate, earlier.strength AS previous_strength
FROM strengths AS now
LEFT JOIN strengths AS earlier
    ON earlier.feature = now.feature AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
