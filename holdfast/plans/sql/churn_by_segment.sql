-- uses: segmented
SELECT segmentation, segment_name, list_position(names, segment_name) AS segment_no,
       count(*) AS customers, 100 * avg(churn_flag) AS churned_pct
FROM (SELECT churn_flag, unnest(['tenure', 'monetary', 'service']) AS segmentation,
             unnest([tenure_segment, monetary_segment, service_segment]) AS segment_name,
             unnest([['new', 'loyal', 'premium', 'veteran'], ['economy', 'standard', 'premium'],
                     ['basic', 'light', 'plus', 'full']]) AS names
      FROM segmented)
WHERE segment_name IS NOT NULL
GROUP BY ALL
