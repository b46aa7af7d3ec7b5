-- uses: sound_lines
SELECT file_name, line_no,
       CASE WHEN header_ok IS NOT TRUE THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) <> 21 THEN 'bad_field_count'
            WHEN NOT integers_ok[1] THEN 'bad_senior_citizen'
            WHEN NOT integers_ok[2] THEN 'bad_tenure'
            ELSE 'bad_monthly_charges' END AS reason,
       line_text
FROM (
    SELECT *, list_transform(
        [fields[list_position(names, 'senior_citizen')], fields[list_position(names, 'tenure')]],
        lambda text: text = '' OR regexp_full_match(text, '[+-]?\d+')
                                  AND try_cast(text AS BIGINT) IS NOT NULL) AS integers_ok
    FROM split_lines ANTI JOIN sound_lines USING (line_id) LEFT JOIN headers USING (file_name))
WHERE line_no > 1 AND line_text <> ''
