SELECT split_name, 'shared_' || source || 's' AS cut_name, user_id, count(*) AS lost_rows
FROM full_log
GROUP BY ALL
HAVING min(elapsed) > 172800
UNION ALL
SELECT split_name, 'second_day', user_id, count(*)
FROM full_log
GROUP BY split_name, user_id
HAVING NOT bool_or(elapsed BETWEEN 86400 AND 172800)
