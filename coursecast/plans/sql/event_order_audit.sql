WITH task_rows AS (
    SELECT *,
           min(timestamp) FILTER (action = 'started_attempt')
               OVER (PARTITION BY split_name, user_id, step_id) AS first_attempt
    FROM full_log
    WHERE step_id IN (SELECT step_id FROM step_classes WHERE is_problem)
)
SELECT split_name, user_id, step_id, first_attempt,
       min(timestamp) AS first_result,
       count(*) FILTER (action = 'correct') AS early_correct,
       count(*) FILTER (action = 'wrong') AS early_wrong,
       count(*) FILTER (action = 'passed') AS early_passed,
       min(elapsed) <= 172800 AS in_window
FROM task_rows
WHERE action IN ('correct', 'wrong', 'passed')
  AND (first_attempt IS NULL OR timestamp < first_attempt)
GROUP BY split_name, user_id, step_id, first_attempt
