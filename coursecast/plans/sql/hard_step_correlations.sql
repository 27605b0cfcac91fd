WITH hard AS (
    SELECT min_attempts, step_id
    FROM step_rates, (VALUES (1000), (100)) thresholds(min_attempts)
    WHERE difficulty_rank <= 20 AND correct + wrong > min_attempts
),
solvers AS (SELECT DISTINCT min_attempts, user_id FROM hard JOIN early_solves USING (step_id)),
counts AS (
    SELECT min_attempts, user_id, step_id, coalesce(solves, 0) AS solves
    FROM solvers JOIN hard USING (min_attempts) LEFT JOIN early_solves USING (user_id, step_id)
),
found AS (
    SELECT min_attempts, a.step_id AS step_a, b.step_id AS step_b, count(*) AS num_users,
           nullif(corr(a.solves, b.solves), 'NaN') AS pearson_r
    FROM counts a JOIN counts b USING (min_attempts, user_id)
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(num_users, 0) AS num_users)
FROM (
    SELECT min_attempts, a.step_id AS step_a, b.step_id AS step_b
    FROM hard a JOIN hard b USING (min_attempts)
    WHERE a.step_id < b.step_id
)
LEFT JOIN found USING (min_attempts, step_a, step_b)
