WITH dated AS (
    SELECT action, DATE '1970-01-01' + day_no::INT AS day, count(*) AS num_rows
    FROM window_log
    WHERE is_known
    GROUP BY ALL
),
bins AS (
    SELECT action, unnest(generate_series(first_sunday, last_day + 13, INTERVAL 14 DAY))::DATE AS bin_end
    FROM (
        SELECT action, min(day) + (7 - isodow(min(day)))::INT AS first_sunday, max(day) AS last_day
        FROM dated
        GROUP BY action
    )
)
SELECT bins.action, bin_end, coalesce(sum(num_rows), 0)::BIGINT AS num_rows
FROM bins LEFT JOIN dated ON dated.action = bins.action AND day BETWEEN bin_end - 13 AND bin_end
GROUP BY ALL
