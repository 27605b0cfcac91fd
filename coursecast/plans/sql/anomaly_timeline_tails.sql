WITH faults AS (
    SELECT user_id, list(step_id) AS steps
    FROM anomalies
    WHERE split_name = 'score' AND anomaly = 'undiscovered_problem'
    GROUP BY user_id
)
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY timestamp DESC, action DESC, step_id DESC
       ))::INT AS from_end,
       step_id, timestamp, action, list_contains(steps, step_id) AS on_undiscovered_step
FROM window_log JOIN faults USING (user_id)
WHERE split_name = 'score'
QUALIFY from_end <= 5
