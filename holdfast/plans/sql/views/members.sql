-- The members of each request body that is a JSON object; of a repeated key, the last.
SELECT request_no, member.key AS name, member.type AS kind, member.value ->> '$' AS content,
       member.key IN ('tenure', 'monthly_charges', 'total_charges') AS is_measure,
       is_measure OR member.key IN (
           'gender', 'senior_citizen', 'partner', 'dependents', 'phone_service', 'multiple_lines',
           'internet_service', 'online_security', 'online_backup', 'device_protection',
           'tech_support', 'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing',
           'payment_method') AS is_feature
FROM scoring_requests,
     json_each(CASE WHEN try(json_type(request_body)) = 'OBJECT' THEN request_body END) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY request_no, member.key)
