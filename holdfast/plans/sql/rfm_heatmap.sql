-- uses: segmented
SELECT tenure_segment,
       list_position(['new', 'loyal', 'premium', 'veteran'], tenure_segment) AS segment_no,
       100 * avg(churn_flag) FILTER (monetary_segment = 'economy') AS economy_pct,
       100 * avg(churn_flag) FILTER (monetary_segment = 'standard') AS standard_pct,
       100 * avg(churn_flag) FILTER (monetary_segment = 'premium') AS premium_pct
FROM segmented WHERE tenure_segment IS NOT NULL GROUP BY tenure_segment
