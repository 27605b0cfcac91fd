SELECT user_id, min_timestamp, make_timestamp(min_timestamp * 1000000) AS first_seen,
       discovered, passed, started_attempt, viewed, correct, wrong, num_days,
       num_actions, passed_course
FROM learners JOIN course_labels USING (split_name, user_id)
WHERE cut = 'full'
