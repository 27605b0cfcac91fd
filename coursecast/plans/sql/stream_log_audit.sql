SELECT user_id, step_id,
       count(*) FILTER (source = 'submission' AND action = 'correct') AS correct,
       count(*) FILTER (source = 'submission' AND action = 'wrong') AS wrong,
       min(timestamp) FILTER (source = 'submission' AND action IN ('correct', 'wrong'))
           AS first_submission,
       NOT bool_or(source = 'event' AND action = 'started_attempt') AS missing_attempt,
       correct > 0 AND NOT bool_or(source = 'event' AND action = 'passed') AS correct_not_passed
FROM full_log
WHERE split_name = 'score'
GROUP BY user_id, step_id
HAVING correct + wrong > 0 AND (missing_attempt OR correct_not_passed)
