SELECT split_name, anomaly, entity_kind,
       (row_number() OVER (
           PARTITION BY split_name, anomaly, entity_kind ORDER BY count(*) DESC, entity_id
       ))::INT AS place,
       entity_id, count(*) AS num_pairs
FROM (
    SELECT *, unnest(['user', 'step']) AS entity_kind, unnest([user_id, step_id]) AS entity_id
    FROM anomalies
)
GROUP BY split_name, anomaly, entity_kind, entity_id
QUALIFY place <= 10
