-- uses: members
-- Each way in which a request breaks the strict schema.
WITH objects AS (
    SELECT request_no FROM scoring_requests WHERE try(json_type(request_body)) = 'OBJECT'),
required AS (
    SELECT request_no,
           unnest(['customer_id', 'gender', 'senior_citizen', 'partner', 'dependents', 'tenure',
                   'phone_service', 'multiple_lines', 'internet_service', 'online_security',
                   'online_backup', 'device_protection', 'tech_support', 'streaming_tv',
                   'streaming_movies', 'contract', 'paperless_billing', 'payment_method',
                   'monthly_charges']) AS name
    FROM objects)
SELECT request_no, '$' AS field_name, 'not_object' AS problem
FROM scoring_requests ANTI JOIN objects USING (request_no)
UNION ALL
SELECT request_no, name, 'absent' FROM required ANTI JOIN members USING (request_no, name)
UNION ALL
SELECT request_no, name,
       CASE WHEN NOT is_feature AND name <> 'customer_id' THEN 'extra'
            WHEN name = 'total_charges' AND kind = 'NULL' THEN NULL
            WHEN name IN ('senior_citizen', 'tenure') THEN
                CASE WHEN kind = 'VARCHAR' OR NOT regexp_full_match(coalesce(content, ''), '-?\d+')
                     THEN 'wrong_type'
                     WHEN try_cast(content AS DOUBLE) NOT BETWEEN 0 AND if(name = 'tenure', 120, 1)
                     THEN 'out_of_range' END
            WHEN is_measure THEN
                if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND isfinite(try_cast(content AS DOUBLE)), NULL, 'wrong_type')
            WHEN kind <> 'VARCHAR' THEN 'wrong_type' END AS problem
FROM members WHERE problem IS NOT NULL
