-- uses: typed
-- Complete customers with their three segments.
WITH counted AS (
    SELECT *, len(list_filter([multiple_lines, online_security, online_backup, device_protection,
                               tech_support, streaming_tv, streaming_movies],
                              lambda service: service = 'Yes'))::INT AS service_count
    FROM typed WHERE is_complete)
SELECT *,
       CASE WHEN tenure < 0 THEN NULL WHEN tenure <= 12 THEN 'new' WHEN tenure <= 24 THEN 'loyal'
            WHEN tenure <= 48 THEN 'premium' ELSE 'veteran' END AS tenure_segment,
       CASE WHEN monthly_charges <= quantile_cont(monthly_charges, 1e0 / 3) OVER () THEN 'economy'
            WHEN monthly_charges <= quantile_cont(monthly_charges, 2e0 / 3) OVER () THEN 'standard'
            ELSE 'premium' END AS monetary_segment,
       CASE WHEN service_count = 0 THEN 'basic' WHEN service_count <= 2 THEN 'light'
            WHEN service_count <= 4 THEN 'plus' ELSE 'full' END AS service_segment,
       (churn = 'Yes')::INT AS churn_flag
FROM counted
