SELECT user_id, floor(timestamp / 60)::BIGINT * 60 AS minute_start, count(*) AS num_actions,
       count(*) FILTER (source = 'submission') AS num_submissions,
       max(same_second) AS peak_second_actions
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, timestamp) AS same_second FROM train_log)
GROUP BY ALL
HAVING count(*) >= 100
