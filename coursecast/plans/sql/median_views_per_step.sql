SELECT median_views, count(*) AS num_steps
FROM (
    SELECT median(viewed) AS median_views
    FROM pairs
    WHERE cut = 'window' AND split_name = 'train' AND is_problem AND viewed > 0
    GROUP BY step_id
)
GROUP BY median_views
