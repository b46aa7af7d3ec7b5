-- uses: split_lines
-- The first line of each file, compared with the customer columns.
SELECT file_name, names,
       len(list_filter(expected, lambda name: NOT list_contains(names, name))) AS absent_columns,
       len(list_filter(names, lambda name: NOT list_contains(expected, name))) AS extra_columns,
       list_sort(names) = list_sort(expected) AS header_ok
FROM (
    SELECT file_name, coalesce(fields, []) AS names,
           ['customer_id', 'gender', 'senior_citizen', 'partner', 'dependents', 'tenure',
            'phone_service', 'multiple_lines', 'internet_service', 'online_security',
            'online_backup', 'device_protection', 'tech_support', 'streaming_tv',
            'streaming_movies', 'contract', 'paperless_billing', 'payment_method',
            'monthly_charges', 'total_charges', 'churn'] AS expected
    FROM split_lines WHERE line_no = 1)
