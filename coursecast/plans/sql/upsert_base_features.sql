SELECT user_id, min_timestamp, discovered, passed, started_attempt, viewed, correct, wrong, num_days,
       passed_course
FROM window_learners
WHERE split_name = 'train'
