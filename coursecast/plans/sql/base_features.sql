SELECT split_name, user_id, discovered, passed, started_attempt, viewed, correct, wrong, num_days,
       passed_course
FROM window_learners
