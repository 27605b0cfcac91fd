SELECT split_name, user_id, num_actions, num_timestamps, num_steps, aps FROM window_learners
