-- uses: segmented
-- The correlation of every two variables.
WITH customers AS MATERIALIZED (
    SELECT * EXCLUDE (customer_id, churn, is_clean, is_complete)
             REPLACE (CASE senior_citizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS senior_citizen),
           row_number() OVER () AS row_id
    FROM segmented),
ones AS (
    SELECT row_id, name || '_' || category AS variable
    FROM (UNPIVOT customers
          ON COLUMNS(* EXCLUDE (row_id, tenure, monthly_charges, total_charges, service_count,
                                churn_flag))
          INTO NAME name VALUE category)),
cells AS (
    SELECT row_id, variable, (ones.row_id IS NOT NULL)::DOUBLE AS x
    FROM (SELECT row_id, unnest((SELECT list(DISTINCT variable) FROM ones)) AS variable
          FROM customers)
    LEFT JOIN ones USING (row_id, variable)
    UNION ALL
    SELECT row_id,
           unnest(['tenure', 'monthly_charges', 'total_charges', 'service_count', 'churn_flag']),
           unnest([tenure, monthly_charges, total_charges, service_count, churn_flag])
    FROM customers),
vectors AS (
    SELECT variable, list(x - mean ORDER BY row_id) AS centred, min(x) < max(x) AS varies
    FROM (SELECT *, avg(x) OVER (PARTITION BY variable) AS mean FROM cells)
    GROUP BY variable)
SELECT a.variable AS variable_a, b.variable AS variable_b,
       CASE WHEN a.varies AND b.varies THEN list_cosine_similarity(a.centred, b.centred) END
           AS correlation
FROM vectors AS a JOIN vectors AS b ON a.variable < b.variable
