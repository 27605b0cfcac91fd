SELECT split_name, user_id,
       row_number() OVER (PARTITION BY split_name ORDER BY aps DESC, user_id) AS place,
       num_actions, num_timestamps, num_steps, aps,
       quantile_cont(aps, 0.99) OVER (PARTITION BY split_name) AS aps_p99
FROM window_learners
QUALIFY aps > 3
