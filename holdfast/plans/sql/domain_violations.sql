-- uses: typed
UNPIVOT (
    SELECT count(*) FILTER (tenure < 0 OR tenure > 120) AS tenure_range,
           count(*) FILTER (monthly_charges < 0) AS monthly_negative,
           count(*) FILTER (total_charges < 0) AS total_negative,
           count(*) FILTER (tenure > 1 AND total_charges < monthly_charges) AS total_below_monthly,
           count(*) FILTER (partner NOT IN ('Yes', 'No')) AS partner_yes_no,
           count(*) FILTER (dependents NOT IN ('Yes', 'No')) AS dependents_yes_no,
           count(*) FILTER (phone_service NOT IN ('Yes', 'No')) AS phone_service_yes_no,
           count(*) FILTER (paperless_billing NOT IN ('Yes', 'No')) AS paperless_billing_yes_no,
           count(*) FILTER (churn NOT IN ('Yes', 'No')) AS churn_yes_no,
           count(*) AS checked_rows
    FROM typed WHERE total_charges IS NOT NULL)
ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE violations
