-- uses: finished_runs
WITH RECURSIVE candidates AS (
    SELECT run_id, experiment_name, metrics['test_roc_auc'] AS test_roc_auc,
           metrics['test_f1_score'] AS test_f1_score,
           row_number() OVER (PARTITION BY experiment_name ORDER BY start_ms NULLS FIRST, run_id)
               AS turn
    FROM finished_runs WHERE test_roc_auc IS NOT NULL AND test_f1_score IS NOT NULL),
winners AS (
    SELECT * FROM candidates WHERE turn = 1
    UNION ALL
    SELECT c.* FROM winners AS w JOIN candidates AS c USING (experiment_name)
    WHERE c.turn > w.turn AND c.test_roc_auc >= w.test_roc_auc
      AND c.test_f1_score >= w.test_f1_score
    QUALIFY c.turn = min(c.turn) OVER (PARTITION BY experiment_name))
SELECT c.* EXCLUDE (turn), w.run_id AS current_run_id,
       c.run_id IN (SELECT run_id FROM winners) AS promoted
FROM candidates AS c
ASOF LEFT JOIN winners AS w ON c.experiment_name = w.experiment_name AND c.turn > w.turn
