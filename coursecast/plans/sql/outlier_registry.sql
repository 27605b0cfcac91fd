WITH train_pairs AS (SELECT * FROM pairs WHERE cut = 'window' AND split_name = 'train'),
reasons(user_id, reason) AS (
    SELECT user_id, 'listed' FROM outlier_users
    UNION ALL
    SELECT user_id, 'missing_attempt' FROM train_pairs
    WHERE is_problem AND correct + wrong + passed > 0 AND started_attempt = 0
    UNION ALL
    SELECT user_id, 'correct_not_passed' FROM train_pairs
    WHERE is_problem AND correct > 0 AND passed = 0
    UNION ALL
    (SELECT user_id, 'most_undiscovered' FROM train_pairs WHERE discovered = 0
     GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 6)
    UNION ALL
    (SELECT user_id, 'busiest_day' FROM window_learners WHERE split_name = 'train'
     ORDER BY greatest(first_day_rows, num_actions - first_day_rows) DESC, user_id LIMIT 2)
    UNION ALL
    (SELECT user_id, 'most_active' FROM train_log
     GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 20)
)
SELECT user_id,
       bool_or(reason = 'listed') AS listed,
       bool_or(reason = 'missing_attempt') AS missing_attempt,
       bool_or(reason = 'correct_not_passed') AS correct_not_passed,
       bool_or(reason = 'most_undiscovered') AS most_undiscovered,
       bool_or(reason = 'busiest_day') AS busiest_day,
       bool_or(reason = 'most_active') AS most_active
FROM reasons
GROUP BY user_id
