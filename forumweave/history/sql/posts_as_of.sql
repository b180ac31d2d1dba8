SELECT post_id,
       last(text ORDER BY creation_date, id) FILTER (kind IN (1, 4, 7)) AS title,
       last(text ORDER BY creation_date, id) FILTER (kind IN (2, 5, 8)) AS body,
       last(text ORDER BY creation_date, id) FILTER (kind IN (3, 6, 9)) AS tags,
       coalesce(last(kind = 10 ORDER BY creation_date, id) FILTER (kind >= 10), false) AS is_closed,
       max(creation_date) AS last_change
FROM (SELECT *, post_history_type_id AS kind FROM forum_post_history)
WHERE kind BETWEEN 1 AND 11 AND post_id IS NOT NULL AND creation_date <= TIMESTAMP '2024-01-01'
GROUP BY post_id
