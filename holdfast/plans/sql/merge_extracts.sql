-- uses: sound_lines
SELECT * EXCLUDE (file_name, line_no, extract_date, delivered_at, line_id), extract_date, file_name
FROM sound_lines
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY extract_date DESC, delivered_at DESC, line_id DESC) = 1
