-- uses: sound_lines
SELECT file_name, coalesce(any_value(h.header_ok), false) AS header_ok,
       coalesce(any_value(h.absent_columns), 21)::INT AS absent_columns,
       coalesce(any_value(h.extra_columns), 0)::INT AS extra_columns,
       count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (line_no > 1 AND line_text = '') AS empty_lines,
       count(sound_id) AS sound_lines,
       data_lines - empty_lines - count(sound_id) AS rejected_lines,
       md5(string_agg(line_text || chr(10), '' ORDER BY line_no)) AS content_md5
FROM extract_lines
LEFT JOIN headers AS h USING (file_name)
LEFT JOIN (SELECT line_id AS sound_id FROM sound_lines) ON sound_id = line_id
GROUP BY file_name
