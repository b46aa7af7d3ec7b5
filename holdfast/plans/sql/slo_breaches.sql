-- uses: calls
SELECT log_date, http_method, url_path, count(*) AS request_count,
       count(*) FILTER (ms > 500) AS breach_count, avg((ms > 500)::INT) AS breach_share,
       max(ms) AS worst_latency_ms, first(request_id ORDER BY ms DESC, log_id) AS worst_request_id
FROM calls WHERE ms IS NOT NULL GROUP BY ALL
