SELECT user_id,
       count(*) FILTER (elapsed <= 86400 AND action = 'discovered') AS h0_24_discovered,
       count(*) FILTER (elapsed <= 86400 AND action = 'passed') AS h0_24_passed,
       count(*) FILTER (elapsed <= 86400 AND action = 'started_attempt') AS h0_24_started_attempt,
       count(*) FILTER (elapsed <= 86400 AND action = 'viewed') AS h0_24_viewed,
       count(*) FILTER (elapsed <= 86400 AND action = 'correct') AS h0_24_correct,
       count(*) FILTER (elapsed <= 86400 AND action = 'wrong') AS h0_24_wrong,
       count(*) FILTER (elapsed <= 86400 AND is_known) AS h0_24_actions,
       count(*) FILTER (elapsed > 86400 AND action = 'discovered') AS h24_48_discovered,
       count(*) FILTER (elapsed > 86400 AND action = 'passed') AS h24_48_passed,
       count(*) FILTER (elapsed > 86400 AND action = 'started_attempt') AS h24_48_started_attempt,
       count(*) FILTER (elapsed > 86400 AND action = 'viewed') AS h24_48_viewed,
       count(*) FILTER (elapsed > 86400 AND action = 'correct') AS h24_48_correct,
       count(*) FILTER (elapsed > 86400 AND action = 'wrong') AS h24_48_wrong,
       count(*) FILTER (elapsed > 86400 AND is_known) AS h24_48_actions,
       h24_48_actions - h0_24_actions AS act_diff_day
FROM train_window
GROUP BY user_id
