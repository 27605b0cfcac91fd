WITH found AS (
    SELECT split_name, a.feature AS feature_a, b.feature AS feature_b,
           nullif(corr(a.value, b.value), 'NaN') AS pearson_r
    FROM feature_values a JOIN feature_values b USING (split_name, user_id)
    GROUP BY ALL
)
SELECT *
FROM (SELECT * FROM splits, feature_names a(feature_a), feature_names b(feature_b))
LEFT JOIN found USING (split_name, feature_a, feature_b)
