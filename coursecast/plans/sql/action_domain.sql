WITH observed AS (
    SELECT split_name, source, action, count(*) AS num_rows
    FROM raw_log
    WHERE action IS NOT NULL
    GROUP BY ALL
),
expected AS (SELECT *, true AS is_listed FROM splits, known_actions)
SELECT split_name || '_' || source || 's' AS table_name, action, coalesce(num_rows, 0) AS num_rows,
       coalesce(num_rows, 0) / sum(num_rows) OVER (PARTITION BY split_name, source) AS share,
       is_listed IS NOT NULL AS is_expected
FROM observed FULL JOIN expected USING (split_name, source, action)
