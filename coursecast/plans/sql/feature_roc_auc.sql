WITH areas AS (
    SELECT feature, avg((sign(p.value - n.value) + 1) / 2) AS roc_auc
    FROM feature_values p JOIN feature_values n USING (feature)
    WHERE p.passed_course = 1 AND n.passed_course = 0
    GROUP BY feature
)
SELECT feature, count(*) FILTER (passed_course = 1) AS positives,
       count(*) FILTER (passed_course = 0) AS negatives, roc_auc
FROM feature_names LEFT JOIN feature_values USING (feature) LEFT JOIN areas USING (feature)
GROUP BY ALL
