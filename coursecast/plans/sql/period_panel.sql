WITH grid AS (
    SELECT user_id, period_hours, unnest(range(48 // period_hours))::INT AS period_no
    FROM course_labels, (VALUES (24), (6)) lengths(period_hours)
)
SELECT user_id, period_hours, period_no,
       format('{}-{}H', period_no * period_hours, (period_no + 1) * period_hours) AS period_label,
       count(*) FILTER (
           is_known AND greatest(ceil(elapsed / (period_hours * 3600)) - 1, 0) = period_no
       ) AS num_actions
FROM grid JOIN train_window USING (user_id)
GROUP BY ALL
