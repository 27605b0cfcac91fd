SELECT split_name, action, count(*) AS num_rows, count(DISTINCT step_id) AS num_steps,
       action IN ('discovered', 'viewed', 'passed') AS is_allowed
FROM full_log JOIN step_classes USING (step_id)
WHERE source = 'event' AND NOT is_problem
GROUP BY split_name, action
