SELECT split_name, user_id, discovered, passed, started_attempt, viewed, correct, wrong, num_days,
       passed_course
FROM learners LEFT JOIN course_labels USING (split_name, user_id)
WHERE cut = 'per_source'
