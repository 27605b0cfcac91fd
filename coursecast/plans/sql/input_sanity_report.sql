WITH inputs AS (SELECT DISTINCT split_name, source FROM splits, known_actions)
SELECT t.split_name || '_' || t.source || 's' AS table_name, report.*
FROM inputs t, LATERAL (
    WITH all_rows AS (SELECT * FROM raw_log WHERE split_name = t.split_name AND source = t.source),
    own AS (SELECT * FROM all_rows WHERE COLUMNS(*) IS NOT NULL),
    counterpart AS (SELECT * FROM full_log WHERE split_name <> t.split_name AND source = t.source),
    own_events AS (SELECT * FROM full_log WHERE split_name = t.split_name AND source = 'event'),
    expected AS (SELECT action FROM known_actions WHERE source = t.source)
    SELECT
        (SELECT count(*) FROM all_rows) AS num_rows,
        (SELECT count(*) FROM all_rows WHERE step_id IS NULL) AS null_step_ids,
        (SELECT count(*) FROM all_rows WHERE timestamp IS NULL) AS null_timestamps,
        (SELECT count(*) FROM all_rows WHERE user_id IS NULL) AS null_user_ids,
        (SELECT count(*) FROM all_rows WHERE action IS NULL) AS null_actions,
        (SELECT count(*) FROM own ANTI JOIN expected USING (action)) AS unknown_action_rows,
        (SELECT count(*) FROM expected ANTI JOIN own USING (action)) AS absent_actions,
        (SELECT min(timestamp) FROM own) AS min_timestamp,
        (SELECT max(timestamp) FROM own) AS max_timestamp,
        (SELECT count(DISTINCT user_id) FROM own) AS num_users,
        (SELECT count(DISTINCT step_id) FROM own) AS num_steps,
        (SELECT count(DISTINCT user_id) FROM own SEMI JOIN counterpart USING (user_id))
            AS shared_users,
        (SELECT count(DISTINCT step_id) FROM own ANTI JOIN counterpart USING (step_id))
            AS unshared_steps,
        coalesce(
            (SELECT min(timestamp) FROM own) <= (SELECT max(timestamp) FROM counterpart)
                AND (SELECT min(timestamp) FROM counterpart) <= (SELECT max(timestamp) FROM own),
            false
        ) AS overlaps_in_time,
        (SELECT count(DISTINCT user_id) FROM own ANTI JOIN own_events USING (user_id))
            AS users_without_events
) report
