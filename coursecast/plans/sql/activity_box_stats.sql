WITH quartiles AS (
    SELECT split_name, metric, count(*) AS num_values, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM activity_values
    GROUP BY ALL
),
judged AS (
    SELECT *, q1 - 1.5 * (q3 - q1) - value > 1e-9 AS is_below,
           value - (q3 + 1.5 * (q3 - q1)) > 1e-9 AS is_above
    FROM activity_values JOIN quartiles USING (split_name, metric)
)
SELECT split_name, metric, num_values, q1, median, q3,
       min(value) FILTER (NOT is_below AND NOT is_above) AS low_whisker,
       max(value) FILTER (NOT is_below AND NOT is_above) AS high_whisker,
       count(*) FILTER (is_below) AS num_below,
       count(*) FILTER (is_above) AS num_above
FROM judged
GROUP BY ALL
