SELECT split_name, action, times_logged, count(*) AS num_pairs
FROM (
    SELECT split_name, user_id, step_id, action, count(*) AS times_logged
    FROM full_log
    WHERE source = 'event' AND action IN ('discovered', 'passed')
    GROUP BY ALL
)
GROUP BY ALL
