SELECT user_id, min_timestamp, discovered, passed, started_attempt, viewed, correct, wrong, num_days,
       passed_course
FROM window_learners ANTI JOIN outlier_users USING (user_id)
WHERE split_name = 'train' AND min_timestamp >= epoch(DATE '2015-08-01')
