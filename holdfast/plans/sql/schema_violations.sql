-- uses: typed
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (total_charges, is_clean, is_complete))::VARCHAR FROM typed)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
checks AS (
    SELECT column_name, 'not_null' AS check_name, v IS NOT NULL AS ok FROM cells
    UNION ALL
    SELECT column_name, 'allowed', CASE
        WHEN column_name = 'gender' THEN v IN ('Female', 'Male')
        WHEN column_name = 'senior_citizen' THEN v IN ('0', '1')
        WHEN column_name = 'tenure' THEN try_cast(v AS BIGINT) BETWEEN 0 AND 120
        WHEN column_name = 'monthly_charges' THEN try_cast(v AS DOUBLE) >= 0
        WHEN column_name = 'multiple_lines' THEN v IN ('No', 'No phone service', 'Yes')
        WHEN column_name = 'internet_service' THEN v IN ('DSL', 'Fiber optic', 'No')
        WHEN column_name = 'contract' THEN v IN ('Month-to-month', 'One year', 'Two year')
        WHEN column_name = 'payment_method' THEN v IN (
            'Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check',
            'Mailed check')
        WHEN column_name IN ('partner', 'dependents', 'phone_service', 'paperless_billing', 'churn')
            THEN v IN ('No', 'Yes')
        ELSE v IN ('No', 'No internet service', 'Yes') END
    FROM cells WHERE column_name <> 'customer_id')
SELECT column_name, check_name, count(*) FILTER (NOT ok) AS violations, violations = 0 AS passed
FROM checks GROUP BY column_name, check_name
