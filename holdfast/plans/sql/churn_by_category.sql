-- uses: typed
SELECT feature, category, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share_pct,
       100 * avg((churn = 'Yes')::INT) AS churned_pct, 100 * avg((churn = 'No')::INT) AS stayed_pct
FROM (
    UNPIVOT (
        SELECT * EXCLUDE (customer_id, tenure, monthly_charges, total_charges, is_clean,
                          is_complete)
                 REPLACE (CASE senior_citizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END
                          AS senior_citizen)
        FROM typed WHERE is_complete)
    ON COLUMNS(* EXCLUDE (churn)) INTO NAME feature VALUE category)
GROUP BY feature, category
