WITH viewed_learners AS (
    SELECT split_name || '_' || cut AS view_name, user_id, correct, viewed, started_attempt,
           num_days, num_actions, if(correct + wrong = 0, viewed, NULL) AS passive_viewed
    FROM learners
    WHERE view_name IN ('train_full', 'train_window', 'score_window')
)
SELECT view_name, metric, (row_number() OVER (board ORDER BY amount DESC, user_id))::INT AS place,
       user_id, amount, quantile_cont(amount, 0.99) OVER board AS amount_p99
FROM viewed_learners UNPIVOT (
    amount FOR metric IN (correct, viewed, started_attempt, num_days, num_actions, passive_viewed)
)
WINDOW board AS (PARTITION BY view_name, metric)
QUALIFY place <= if(metric IN ('num_days', 'num_actions'), 20, 10)
