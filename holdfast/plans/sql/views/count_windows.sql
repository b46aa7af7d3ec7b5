-- uses: readings, baseline_bins
-- The closed 200-value windows of each replica, by time of receipt and by order of arrival.
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY by_time, replica_name
                                 ORDER BY if(by_time, received_at, NULL), request_no) AS turn
    FROM (SELECT *, unnest([true, false]) AS by_time FROM readable)),
counted AS (
    SELECT by_time, t.replica_name, t.feature, turn, t.received_at, x,
           count(x) OVER (PARTITION BY by_time, t.replica_name, t.feature ORDER BY turn) AS seen
    FROM (SELECT *, unnest(['tenure', 'monthly_charges', 'total_charges']) AS feature
          FROM turns) AS t
    LEFT JOIN readings USING (request_no, feature)),
closings AS (
    SELECT DISTINCT by_time, replica_name, feature, 0::BIGINT AS window_no, 0::BIGINT AS upto,
           0::BIGINT AS closing_turn
    FROM counted
    UNION ALL
    SELECT by_time, replica_name, feature, window_no + 1, min(seen), min(turn)
    FROM closings JOIN counted USING (by_time, replica_name, feature)
    WHERE turn % 50 = 0 AND seen >= upto + 200
    GROUP BY ALL),
shares AS (
    SELECT by_time, replica_name, feature, window_no, expected,
           max(received_at) FILTER (turn = closing_turn) AS closed_at,
           greatest(avg((x BETWEEN lower_edge AND upper_edge)::INT), 1e-6) AS actual
    FROM closings JOIN counted USING (by_time, replica_name, feature)
    LEFT JOIN baseline_bins USING (feature)
    WHERE window_no > 0 AND seen > upto - 200 AND seen <= upto
    GROUP BY by_time, replica_name, feature, window_no, lower_edge, upper_edge, expected)
SELECT *, CASE WHEN round(psi, 4) < 0.1 THEN 'stable' WHEN round(psi, 4) < 0.25 THEN 'moderate'
               ELSE 'significant' END AS drift_status
FROM (SELECT by_time, replica_name, feature, window_no, closed_at,
             coalesce(sum((actual - expected) * ln(actual / expected)), 0) AS psi
      FROM shares GROUP BY ALL)
