-- Each logged call once, with missing latencies and probabilities as null.
SELECT DISTINCT log_id, request_id, replica_name, http_method, url_path, status_code, customer_id,
       epoch_us(requested_at) AS micros, make_timestamp(micros) AS called_at,
       called_at::DATE AS log_date,
       CASE WHEN isfinite(latency_ms) THEN latency_ms END AS ms,
       CASE WHEN churn_probability BETWEEN 0 AND 1 THEN churn_probability END AS p
FROM access_log
