-- uses: typed
SELECT count(*) AS rows_before,
       count(*) FILTER (total_charges IS NULL) AS rows_without_total,
       count(*) FILTER (total_charges IS NOT NULL AND NOT is_clean) AS rows_breaking_rules,
       count(*) FILTER (is_clean) AS rows_after,
       count(*) FILTER (is_complete) AS complete_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (customer_id) FROM subscribers))
           AS duplicate_profiles,
       (SELECT count(customer_id)
        FROM (SELECT customer_id FROM subscribers GROUP BY customer_id HAVING count(*) > 1))
           AS repeated_ids
FROM typed
