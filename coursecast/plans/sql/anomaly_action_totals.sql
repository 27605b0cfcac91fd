SELECT split_name, anomaly, count(user_id) AS num_pairs,
       count(DISTINCT user_id) AS num_users, count(DISTINCT step_id) AS num_steps,
       coalesce(sum(discovered), 0)::BIGINT AS discovered,
       coalesce(sum(passed), 0)::BIGINT AS passed,
       coalesce(sum(started_attempt), 0)::BIGINT AS started_attempt,
       coalesce(sum(viewed), 0)::BIGINT AS viewed,
       coalesce(sum(correct), 0)::BIGINT AS correct,
       coalesce(sum(wrong), 0)::BIGINT AS wrong
FROM (SELECT * FROM splits, anomaly_names) LEFT JOIN anomalies USING (split_name, anomaly)
GROUP BY split_name, anomaly
