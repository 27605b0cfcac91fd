WITH seen AS (
    SELECT days::INT AS window_days, user_id, passed_course,
           count(*) AS num_rows,
           bool_or(source = 'submission') AS has_submitted,
           count(*) FILTER (action = 'correct') AS correct
    FROM train_log JOIN course_labels USING (user_id), range(1, 8) lengths(days)
    WHERE elapsed <= days * 86400
    GROUP BY ALL
)
SELECT days::INT AS window_days,
       coalesce(sum(num_rows), 0)::BIGINT AS num_rows,
       count(*) FILTER (has_submitted) AS submitters,
       count(*) FILTER (NOT has_submitted AND passed_course = 1) AS silent_finishers,
       (
           SELECT avg((sign(p.correct - n.correct) + 1) / 2)
           FROM seen p JOIN seen n USING (window_days)
           WHERE p.window_days = days AND p.passed_course = 1 AND n.passed_course = 0
       ) AS correct_auc
FROM range(1, 8) lengths(days) LEFT JOIN seen ON seen.window_days = days
GROUP BY days
