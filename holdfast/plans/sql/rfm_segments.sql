-- uses: segmented
SELECT customer_id, tenure, monthly_charges, service_count, tenure_segment, monetary_segment,
       service_segment, churn_flag
FROM segmented
