-- uses: step_values
WITH RECURSIVE curves AS (
    SELECT run_id, step_no, x, row_number() OVER (PARTITION BY run_id ORDER BY step_no) AS turn
    FROM step_values WHERE metric_name = 'val_loss'),
walk AS (
    SELECT DISTINCT run_id, 0::BIGINT AS done, NULL::BIGINT AS at_step, NULL::DOUBLE AS mark,
           0 AS stale
    FROM curves
    UNION ALL
    SELECT run_id, turn, step_no, if(improves, x, mark), if(improves, 0, stale + 1)
    FROM (SELECT *, x IS NOT NULL AND (mark IS NULL OR x < mark - 0.001e0) AS improves
          FROM walk JOIN curves USING (run_id) WHERE turn = done + 1 AND stale < 5)),
stops AS (
    SELECT run_id, max(done) AS walked, max(at_step) FILTER (stale = 5) AS stop_step
    FROM walk GROUP BY run_id)
SELECT run_id, count(*) AS logged_steps, stop_step, count(*) - walked AS saved_steps,
       first(step_no ORDER BY x, step_no) FILTER (turn <= walked AND x IS NOT NULL) AS best_step,
       min(x) FILTER (turn <= walked) AS best_val_loss
FROM curves JOIN stops USING (run_id) GROUP BY run_id, stop_step, walked
