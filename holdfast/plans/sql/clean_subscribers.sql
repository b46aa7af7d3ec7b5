-- uses: typed
SELECT * EXCLUDE (is_clean, is_complete) FROM typed WHERE is_clean
