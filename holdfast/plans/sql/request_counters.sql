-- uses: calls
SELECT http_method, url_path, status_code, count(*) AS request_count,
       max(called_at) AS last_requested_at
FROM calls WHERE status_code IS NOT NULL GROUP BY ALL
