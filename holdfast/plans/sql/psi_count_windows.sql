-- uses: count_windows
SELECT * EXCLUDE (by_time) FROM count_windows WHERE by_time
