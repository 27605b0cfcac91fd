WITH
raw_log AS (
    SELECT 'train' AS split_name, 'event' AS source, user_id, step_id, timestamp, action
    FROM train_events
    UNION ALL
    SELECT 'train', 'submission', user_id, step_id, timestamp, submission_status
    FROM train_submissions
    UNION ALL
    SELECT 'score', 'event', user_id, step_id, timestamp, action
    FROM score_events
    UNION ALL
    SELECT 'score', 'submission', user_id, step_id, timestamp, submission_status
    FROM score_submissions
),
splits(split_name) AS (VALUES ('train'), ('score')),
known_actions(source, action) AS (
    VALUES ('event', 'discovered'), ('event', 'passed'), ('event', 'started_attempt'),
           ('event', 'viewed'), ('submission', 'correct'), ('submission', 'wrong')
),
feature_names(feature) AS (SELECT action FROM known_actions UNION ALL SELECT 'num_days'),
full_log AS (
    SELECT *,
           timestamp - min(timestamp) OVER learner AS elapsed,
           timestamp - min(timestamp) FILTER (source = 'submission') OVER learner AS own_elapsed,
           floor(timestamp / 86400)::BIGINT AS day_no,
           floor(timestamp / 3600)::BIGINT AS hour_no,
           action IN (SELECT action FROM known_actions) AS is_known
    FROM raw_log
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW learner AS (PARTITION BY split_name, user_id)
),
window_log AS (SELECT * FROM full_log WHERE elapsed <= 172800),
train_log AS (SELECT * FROM full_log WHERE split_name = 'train'),
train_window AS (SELECT * FROM window_log WHERE split_name = 'train'),
cut_logs AS NOT MATERIALIZED (
    SELECT 'full' AS cut, * FROM full_log
    UNION ALL
    SELECT 'window', * FROM window_log
    UNION ALL
    SELECT 'per_source', * FROM full_log
    WHERE if(source = 'event', elapsed <= 172800, split_name = 'score' OR own_elapsed <= 172800)
),
course_labels AS (
    SELECT split_name, user_id,
           (count(DISTINCT step_id) FILTER (action = 'correct') >= 40)::INT AS passed_course
    FROM train_log
    GROUP BY ALL
),
step_classes AS (
    SELECT step_id, bool_or(source = 'submission') AS is_problem FROM train_log GROUP BY ALL
),
learners AS NOT MATERIALIZED (
    SELECT cut, split_name, user_id,
           min(timestamp) AS min_timestamp,
           count(*) FILTER (action = 'discovered') AS discovered,
           count(*) FILTER (action = 'passed') AS passed,
           count(*) FILTER (action = 'started_attempt') AS started_attempt,
           count(*) FILTER (action = 'viewed') AS viewed,
           count(*) FILTER (action = 'correct') AS correct,
           count(*) FILTER (action = 'wrong') AS wrong,
           count(DISTINCT day_no) AS num_days,
           count(*) AS num_actions,
           count(DISTINCT timestamp) AS num_timestamps,
           count(DISTINCT step_id) AS num_steps,
           count(*) / count(DISTINCT timestamp) AS aps,
           count(*) FILTER (elapsed <= 86400) AS first_day_rows
    FROM cut_logs
    GROUP BY ALL
),
window_learners AS (
    SELECT * FROM learners LEFT JOIN course_labels USING (split_name, user_id) WHERE cut = 'window'
),
feature_values AS (
    SELECT split_name, user_id, min_timestamp, passed_course, feature, value
    FROM window_learners UNPIVOT (
        value FOR feature IN (discovered, passed, started_attempt, viewed, correct, wrong, num_days)
    )
),
activity_values AS (
    SELECT split_name,
           unnest(['correct', 'aps', 'day_actions', 'day_actions']) AS metric,
           unnest([correct, aps, first_day_rows, num_actions - first_day_rows]) AS value
    FROM window_learners
),
pairs AS NOT MATERIALIZED (
    SELECT cut, split_name, user_id, step_id, is_problem,
           count(*) FILTER (action = 'discovered') AS discovered,
           count(*) FILTER (action = 'passed') AS passed,
           count(*) FILTER (action = 'started_attempt') AS started_attempt,
           count(*) FILTER (action = 'viewed') AS viewed,
           count(*) FILTER (action = 'correct') AS correct,
           count(*) FILTER (action = 'wrong') AS wrong
    FROM cut_logs JOIN step_classes USING (step_id)
    GROUP BY ALL
),
anomaly_names(anomaly) AS (
    VALUES ('undiscovered_problem'), ('undiscovered_non_problem'), ('unviewed_problem'),
           ('viewed_undiscovered_problem')
),
anomalies AS (
    SELECT *
    FROM pairs, anomaly_names
    WHERE cut = 'window' AND CASE anomaly
        WHEN 'undiscovered_problem' THEN is_problem AND discovered = 0
        WHEN 'undiscovered_non_problem' THEN NOT is_problem AND discovered = 0
        WHEN 'unviewed_problem' THEN is_problem AND viewed = 0
        ELSE is_problem AND viewed > 0 AND discovered = 0
    END
),
repaired AS (
    SELECT l.split_name, l.user_id,
           any_value(l.discovered) + count(*) FILTER (anomaly LIKE 'undiscovered%') AS discovered,
           any_value(l.passed) + count(*) FILTER (anomaly = 'undiscovered_non_problem') AS passed,
           l.started_attempt,
           any_value(l.viewed) + count(*) FILTER (anomaly = 'unviewed_problem') AS viewed,
           l.correct, l.wrong, l.num_days, l.passed_course
    FROM window_learners l LEFT JOIN anomalies USING (split_name, user_id)
    GROUP BY ALL
),
end_rows AS NOT MATERIALIZED (
    SELECT cut, split_name, user_id, list_name, step_id, action, timestamp
    FROM cut_logs, (VALUES ('first_action'), ('last_action'), ('last_submission')) lists(list_name)
    WHERE cut <> 'full' AND (list_name <> 'last_submission' OR source = 'submission')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cut, split_name, user_id, list_name
        ORDER BY if(list_name = 'first_action', timestamp, -timestamp), action, step_id
    )
),
train_ends AS (SELECT * FROM end_rows WHERE cut = 'window' AND split_name = 'train'),
common_steps AS (
    SELECT list_name,
           (row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, step_id))::INT AS place,
           step_id, count(*) AS num_users, sum(passed_course)::BIGINT AS finishers
    FROM train_ends JOIN course_labels USING (user_id)
    GROUP BY list_name, step_id
    QUALIFY place <= 10
),
step_rates AS (
    SELECT *, difficulty_rank <= 20 AND correct + wrong > 1000 AS is_hard
    FROM (
        SELECT step_id,
               count(*) FILTER (action = 'correct') AS correct,
               count(*) FILTER (action = 'wrong') AS wrong,
               correct / count(*) AS correct_rate,
               row_number() OVER (ORDER BY correct_rate, step_id) AS difficulty_rank
        FROM train_window
        WHERE source = 'submission' AND action IN ('correct', 'wrong')
        GROUP BY step_id
    )
),
early_solves AS (
    SELECT user_id, step_id, count(*) AS solves
    FROM train_window
    WHERE source = 'submission' AND action = 'correct'
    GROUP BY ALL
),
engagement AS NOT MATERIALIZED (
    SELECT cut, split_name, user_id,
           count(*) FILTER (is_known AND elapsed BETWEEN 86401 AND 172800)
               - count(*) FILTER (is_known AND elapsed <= 86400) AS act_diff_day,
           count(DISTINCT hour_no) FILTER (source = 'event') AS uniq_hour_evn,
           count(DISTINCT hour_no) FILTER (source = 'submission') AS uniq_hour_sub,
           count(DISTINCT step_id) FILTER (source = 'submission') AS sub_steps,
           count(DISTINCT step_id) FILTER (source = 'event') AS evn_steps,
           coalesce(list(step_id) FILTER (source = 'submission' AND action = 'correct'), []) AS solved
    FROM cut_logs
    GROUP BY ALL
),
exit_flags AS NOT MATERIALIZED (
    SELECT cut, split_name, user_id,
           (count(place) FILTER (list_name = 'last_action'))::INT AS pop_last_action,
           (count(place) FILTER (list_name = 'last_submission'))::INT AS pop_last_sub
    FROM end_rows LEFT JOIN common_steps USING (list_name, step_id)
    GROUP BY ALL
),
hard_list AS (
    SELECT coalesce(list(step_id ORDER BY step_id), []) AS hard_steps FROM step_rates WHERE is_hard
),
matrices AS NOT MATERIALIZED (
    SELECT cut, split_name, user_id,
           discovered, passed, started_attempt, viewed, correct, wrong, num_days,
           act_diff_day, uniq_hour_evn, uniq_hour_sub, sub_steps, evn_steps,
           pop_last_action, pop_last_sub,
           [len([s FOR s IN solved IF s = hard]) FOR hard IN hard_steps] AS hard_step_solves,
           if(correct + wrong = 0, -1, correct / (correct + wrong)) AS correct_ratio,
           started_attempt - correct AS loss_step,
           evn_steps - passed AS step_pas,
           discovered + passed + started_attempt + viewed + correct + wrong AS all_sum
    FROM learners
    JOIN engagement USING (cut, split_name, user_id)
    JOIN exit_flags USING (cut, split_name, user_id), hard_list
    WHERE evn_steps > 0
),
model_matrix AS (
    SELECT * EXCLUDE (cut, split_name) FROM matrices WHERE cut = 'per_source' AND split_name = 'train'
),
model_values AS (
    SELECT * FROM (
        SELECT user_id, COLUMNS(* EXCLUDE (user_id, hard_step_solves))::DOUBLE FROM model_matrix
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE user_id)))
    UNION ALL
    SELECT user_id, 'step_id_' || unnest(hard_steps), unnest(hard_step_solves)
    FROM model_matrix, hard_list
),
model_ranks AS (
    SELECT user_id, feature,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM model_values
),
late_submitters AS (
    SELECT user_id,
           min(timestamp) FILTER (source = 'event') AS first_event,
           min(timestamp) FILTER (source = 'submission') AS first_submission,
           first_submission - first_event AS delay_seconds
    FROM train_log
    GROUP BY user_id
    HAVING delay_seconds > 172800
)
