WITH names(feature) AS (
    SELECT feature FROM feature_names
    UNION ALL
    SELECT unnest([
        'act_diff_day', 'uniq_hour_evn', 'uniq_hour_sub', 'sub_steps', 'evn_steps',
        'pop_last_action', 'pop_last_sub', 'correct_ratio', 'loss_step', 'step_pas', 'all_sum'
    ])
    UNION ALL
    SELECT 'step_id_' || unnest(hard_steps) FROM hard_list
),
found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman_rho
    FROM model_ranks a JOIN model_ranks b USING (user_id)
    GROUP BY ALL
)
SELECT *
FROM (SELECT * FROM names a(feature_a), names b(feature_b))
LEFT JOIN found USING (feature_a, feature_b)
