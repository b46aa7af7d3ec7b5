-- uses: members
-- The requests that have a feature and no measure that is not a number.
SELECT request_no, replica_name, make_timestamp(epoch_us(received_at)) AS received_at
FROM scoring_requests
WHERE request_no IN (
    SELECT request_no FROM members WHERE is_feature GROUP BY request_no
    HAVING bool_and(NOT is_measure OR content IS NULL
                    OR regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                       AND coalesce(isfinite(try_cast(content AS DOUBLE)), false)))
