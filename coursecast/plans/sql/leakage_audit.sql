SELECT split_name,
       count(user_id) AS submission_rows,
       count(*) FILTER (elapsed <= 172800) AS shared_cut_rows,
       count(*) FILTER (own_elapsed <= 172800) AS per_source_rows,
       count(*) FILTER (own_elapsed <= 172800 AND elapsed > 172800) AS leaked_rows,
       count(DISTINCT user_id) FILTER (own_elapsed <= 172800 AND elapsed > 172800) AS leaked_users
FROM splits LEFT JOIN (SELECT * FROM full_log WHERE source = 'submission') USING (split_name)
GROUP BY split_name
