SELECT f.user_id,
       f.step_id AS first_step_id, f.action AS first_action, f.timestamp AS first_timestamp,
       l.step_id AS last_step_id, l.action AS last_action, l.timestamp AS last_timestamp,
       s.step_id AS last_sub_step_id, s.action AS last_sub_status, s.timestamp AS last_sub_timestamp
FROM train_ends f
JOIN train_ends l ON l.user_id = f.user_id AND l.list_name = 'last_action'
LEFT JOIN train_ends s ON s.user_id = f.user_id AND s.list_name = 'last_submission'
WHERE f.list_name = 'first_action'
