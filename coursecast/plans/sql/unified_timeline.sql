SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY timestamp, action, step_id, source) AS row_no,
       step_id, timestamp, action, source, elapsed AS elapsed_seconds
FROM train_log
