SELECT split_name, period_hours,
       (row_number() OVER (
           PARTITION BY split_name, period_hours ORDER BY num_actions DESC, user_id, period_no
       ))::INT AS place,
       user_id, period_no, num_actions
FROM (
    SELECT split_name, user_id, period_hours,
           greatest(ceil(elapsed / (period_hours * 3600)) - 1, 0)::INT AS period_no,
           count(*) AS num_actions
    FROM window_log, (VALUES (1), (6), (12), (24)) lengths(period_hours)
    WHERE is_known
    GROUP BY ALL
)
QUALIFY place <= 10
