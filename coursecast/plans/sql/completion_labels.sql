SELECT user_id, target_action,
       count(DISTINCT step_id) FILTER (action = target_action) AS distinct_steps,
       (distinct_steps >= 40)::INT AS passed_course
FROM train_log, (VALUES ('correct'), ('passed')) targets(target_action)
GROUP BY user_id, target_action
