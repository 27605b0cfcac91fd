WITH members AS (
    SELECT 'all_users' AS segment, user_id FROM course_labels
    UNION ALL
    SELECT 'common_' || list_name, user_id FROM train_ends JOIN common_steps USING (list_name, step_id)
    UNION ALL
    SELECT 'late_starter', user_id FROM late_submitters
),
segments(segment) AS (
    VALUES ('all_users'), ('common_last_action'), ('common_last_submission'), ('late_starter')
)
SELECT segment, passed_course, count(user_id) AS num_users,
       count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY segment), 0) AS share
FROM (SELECT * FROM segments, (VALUES (0), (1)) classes(passed_course))
LEFT JOIN (SELECT * FROM members JOIN course_labels USING (user_id)) USING (segment, passed_course)
GROUP BY segment, passed_course
