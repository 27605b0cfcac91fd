SELECT step_id, is_hard,
       count(*) FILTER (solves IS NULL AND passed_course = 0) AS true_negatives,
       count(*) FILTER (solves > 0 AND passed_course = 0) AS false_positives,
       count(*) FILTER (solves IS NULL AND passed_course = 1) AS false_negatives,
       count(*) FILTER (solves > 0 AND passed_course = 1) AS true_positives
FROM (SELECT * FROM step_rates, course_labels WHERE difficulty_rank <= 20)
LEFT JOIN early_solves USING (user_id, step_id)
GROUP BY ALL
