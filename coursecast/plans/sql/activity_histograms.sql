WITH sample AS (
    SELECT metric, value, min(value) OVER all_values AS low, max(value) OVER all_values AS high,
           stddev_samp(value) OVER all_values * pow(count(*) OVER all_values, -0.2) AS bandwidth
    FROM activity_values
    WHERE split_name = 'train' AND metric <> 'correct'
    WINDOW all_values AS (PARTITION BY metric)
),
bins AS (
    SELECT metric, bin::INT AS bin_no, any_value(center) AS bin_center,
           count(*) FILTER (bin = least(floor(50 * (value - low) / (high - low) + 1e-9), 49))
               AS num_values,
           avg(exp(-pow((center - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM (SELECT *, low + (bin + 0.5) * (high - low) / 50 AS center FROM sample, range(50) r(bin))
    WHERE low < high
    GROUP BY metric, bin
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM bins
