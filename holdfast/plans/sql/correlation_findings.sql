-- uses: correlations
WITH correlates AS (
    SELECT if(variable_a = 'churn_flag', variable_b, variable_a) AS a, 'churn_flag' AS b,
           correlation
    FROM correlations WHERE 'churn_flag' IN (variable_a, variable_b) AND correlation IS NOT NULL),
findings AS (
    SELECT 'top_positive' AS finding, *, -round(correlation, 6) AS place FROM correlates
    UNION ALL
    SELECT 'top_negative', *, round(correlation, 6) FROM correlates
    UNION ALL
    SELECT 'collinear', *, -round(correlation, 6) FROM correlations
    WHERE 'churn_flag' NOT IN (variable_a, variable_b) AND abs(round(correlation, 6)) > 0.7)
SELECT finding, row_number() OVER (PARTITION BY finding ORDER BY place, a, b)::INT AS rank_no,
       a AS variable_a, b AS variable_b, correlation
FROM findings QUALIFY finding = 'collinear' OR rank_no <= 10
