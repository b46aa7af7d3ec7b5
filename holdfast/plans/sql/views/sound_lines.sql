-- uses: headers
-- The lines that can be loaded, typed.
WITH named AS (
    SELECT file_name, line_no, extract_date, delivered_at, line_id,
           CASE WHEN header_ok AND len(fields) = 21
                THEN map(names, list_transform(fields, lambda field: nullif(field, ''))) END AS f
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no > 1)
SELECT file_name, line_no, extract_date, f['customer_id'] AS customer_id, f['gender'] AS gender,
       try_cast(f['senior_citizen'] AS BIGINT) AS senior_citizen, f['partner'] AS partner,
       f['dependents'] AS dependents, try_cast(f['tenure'] AS BIGINT) AS tenure,
       f['phone_service'] AS phone_service, f['multiple_lines'] AS multiple_lines,
       f['internet_service'] AS internet_service, f['online_security'] AS online_security,
       f['online_backup'] AS online_backup, f['device_protection'] AS device_protection,
       f['tech_support'] AS tech_support, f['streaming_tv'] AS streaming_tv,
       f['streaming_movies'] AS streaming_movies, f['contract'] AS contract,
       f['paperless_billing'] AS paperless_billing, f['payment_method'] AS payment_method,
       try_cast(f['monthly_charges'] AS DOUBLE) AS monthly_charges,
       f['total_charges'] AS total_charges, f['churn'] AS churn, delivered_at, line_id
FROM named
WHERE f IS NOT NULL
  AND (f['senior_citizen'] IS NULL
       OR regexp_full_match(f['senior_citizen'], '[+-]?\d+') AND senior_citizen IS NOT NULL)
  AND (f['tenure'] IS NULL OR regexp_full_match(f['tenure'], '[+-]?\d+') AND tenure IS NOT NULL)
  AND (f['monthly_charges'] IS NULL
       OR regexp_full_match(f['monthly_charges'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(monthly_charges))
