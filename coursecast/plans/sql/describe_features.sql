WITH populations(population) AS (
    VALUES ('train'), ('score'), ('train_no_outliers'), ('train_no_outliers_no_early')
),
cleaned AS (
    SELECT * FROM feature_values ANTI JOIN outlier_users USING (user_id) WHERE split_name = 'train'
),
members(population, feature, value) AS (
    SELECT split_name, feature, value FROM feature_values
    UNION ALL
    SELECT 'train_no_outliers', feature, value FROM cleaned
    UNION ALL
    SELECT 'train_no_outliers_no_early', feature, value FROM cleaned
    WHERE min_timestamp >= epoch(DATE '2015-08-01')
)
SELECT population, feature, count(value) AS num_users, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT * FROM populations, feature_names) LEFT JOIN members USING (population, feature)
GROUP BY ALL
