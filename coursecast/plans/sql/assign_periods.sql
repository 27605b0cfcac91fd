SELECT split_name, user_id, step_id, timestamp, action, elapsed AS elapsed_seconds,
       if(elapsed <= 86400, '0-24H', '24-48H') AS fixed_period,
       if(2 * elapsed <= max(elapsed) OVER (PARTITION BY split_name), '0-24H', '24-48H')
           AS observed_period
FROM window_log
