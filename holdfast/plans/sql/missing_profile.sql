-- uses: typed
SELECT column_name, count(*) FILTER (missing) AS missing_count,
       100 * avg(missing::INT) AS missing_pct,
       row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS rank_no
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (is_clean, is_complete)) IS NULL FROM typed)
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
GROUP BY column_name HAVING bool_or(missing)
