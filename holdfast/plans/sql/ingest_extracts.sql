-- uses: sound_lines
SELECT * EXCLUDE (delivered_at, line_id) FROM sound_lines
