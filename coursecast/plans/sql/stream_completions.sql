WITH solves AS (
    SELECT user_id, min(timestamp) FILTER (action = 'correct') AS solved_at
    FROM train_log
    WHERE source = 'submission'
    GROUP BY user_id, step_id
)
SELECT user_id, count(solved_at) AS solved_steps, (solved_steps >= 40)::INT AS passed_course,
       list(solved_at ORDER BY solved_at NULLS LAST)[40] AS completed_timestamp
FROM solves
GROUP BY user_id
