SELECT split_name, source, user_id, step_id, timestamp, action FROM window_log
