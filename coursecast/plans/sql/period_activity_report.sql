WITH lengths(period_hours) AS (VALUES (1), (6), (12), (24)),
occupied AS (
    SELECT split_name, user_id, period_hours,
           greatest(ceil(elapsed / (period_hours * 3600)) - 1, 0)::INT AS period_no,
           count(*) FILTER (is_known) AS actions, count(DISTINCT step_id) AS steps
    FROM window_log, lengths
    GROUP BY ALL
),
cells AS (
    SELECT * REPLACE (coalesce(actions, 0) AS actions, coalesce(steps, 0) AS steps)
    FROM (
        SELECT split_name, user_id, period_hours, unnest(range(48 // period_hours))::INT AS period_no
        FROM window_learners, lengths
    )
    LEFT JOIN occupied USING (split_name, user_id, period_hours, period_no)
),
quartiles AS (
    SELECT split_name, period_hours, quantile_cont(actions, [0.25, 0.5, 0.75]) AS q
    FROM cells
    GROUP BY ALL
)
SELECT split_name, period_hours, actions AS record_actions, user_id AS record_user_id,
       period_no AS record_period_no, steps AS record_steps,
       avg((actions = 0)::INT) OVER series AS zero_share,
       q[2] AS median_actions,
       avg((actions > q[2] + 1.5 * (q[3] - q[1]))::INT) OVER series AS outlier_share
FROM cells JOIN quartiles USING (split_name, period_hours)
WINDOW series AS (PARTITION BY split_name, period_hours)
QUALIFY row_number() OVER (series ORDER BY actions DESC, user_id, period_no) = 1
