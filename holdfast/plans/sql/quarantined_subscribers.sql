-- uses: typed
SELECT * EXCLUDE (is_clean, is_complete),
       list_filter([
           if(tenure NOT BETWEEN 0 AND 120, 'tenure_range', NULL),
           if(monthly_charges < 0, 'monthly_negative', NULL),
           if(total_charges < 0, 'total_negative', NULL),
           if(tenure > 1 AND total_charges < monthly_charges, 'total_below_monthly', NULL),
           if(partner NOT IN ('Yes', 'No'), 'partner_yes_no', NULL),
           if(dependents NOT IN ('Yes', 'No'), 'dependents_yes_no', NULL),
           if(phone_service NOT IN ('Yes', 'No'), 'phone_service_yes_no', NULL),
           if(paperless_billing NOT IN ('Yes', 'No'), 'paperless_billing_yes_no', NULL),
           if(churn NOT IN ('Yes', 'No'), 'churn_yes_no', NULL)
       ], lambda name: name IS NOT NULL) AS reasons
FROM typed WHERE total_charges IS NOT NULL AND NOT is_clean
