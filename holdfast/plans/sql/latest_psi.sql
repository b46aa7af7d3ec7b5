-- uses: count_windows
SELECT * EXCLUDE (by_time) FROM count_windows WHERE by_time
QUALIFY window_no = max(window_no) OVER (PARTITION BY replica_name, feature)
