-- uses: calls
SELECT log_date, count(*) FILTER (url_path = '/health') AS health_checks,
       count(*) FILTER (url_path = '/health' AND status_code = '200') / nullif(health_checks, 0)
           AS uptime,
       count(status_code) AS answered_calls, avg((status_code LIKE '4__')::INT) AS share_4xx,
       avg((status_code LIKE '5__')::INT) AS share_5xx,
       CASE WHEN uptime < 0.99 OR share_5xx > 0.01 OR share_4xx > 0.05 THEN 'CRITICAL'
            WHEN uptime < 0.995 OR share_5xx > 0.001 OR share_4xx > 0.01 THEN 'WARNING'
            ELSE 'OK' END AS severity
FROM calls GROUP BY log_date
