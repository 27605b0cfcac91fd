WITH users AS (SELECT DISTINCT split_name, source, user_id FROM full_log),
steps AS (SELECT DISTINCT split_name, source, step_id FROM full_log),
findings(finding, entity_id) AS (
    SELECT 'user_in_both_splits', user_id FROM users
    WHERE source = 'event' GROUP BY user_id HAVING count(*) = 2
    UNION ALL
    SELECT split_name || '_submitter_without_events', user_id FROM users
    GROUP BY split_name, user_id HAVING bool_and(source = 'submission')
    UNION ALL
    SELECT source || '_step_only_' || any_value(split_name), step_id FROM steps
    GROUP BY source, step_id HAVING count(*) = 1
)
SELECT *, CASE WHEN finding = 'submission_step_only_train' THEN entity_id IN (
    SELECT step_id FROM full_log
    WHERE split_name = 'score' AND source = 'event' AND action = 'started_attempt'
) END AS attempted_in_score
FROM findings
