-- Every customer row with numeric charges, and whether it is clean and complete.
SELECT *,
       total_charges IS NOT NULL AND NOT coalesce(
           tenure NOT BETWEEN 0 AND 120 OR monthly_charges < 0 OR total_charges < 0
           OR (tenure > 1 AND total_charges < monthly_charges)
           OR partner NOT IN ('Yes', 'No') OR dependents NOT IN ('Yes', 'No')
           OR phone_service NOT IN ('Yes', 'No') OR paperless_billing NOT IN ('Yes', 'No')
           OR churn NOT IN ('Yes', 'No'), false) AS is_clean,
       list_count([UNPACK(COLUMNS(*)::VARCHAR)]) = 21 AS is_complete
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
        CASE WHEN regexp_full_match(total_charges, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(total_charges AS DOUBLE))
             THEN try_cast(total_charges AS DOUBLE) END AS total_charges)
    FROM subscribers)
