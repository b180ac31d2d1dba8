WITH edits AS (
    SELECT *, coalesce(creation_date > lag(creation_date)
        OVER (PARTITION BY post_id ORDER BY creation_date)
                                       + INTERVAL 24 HOUR, true) AS opens
    FROM forum_post_history WHERE post_history_type_id BETWEEN 4 AND 9 AND post_id IS NOT NULL
)
SELECT post_id, min(creation_date) AS started_at, max(creation_date) AS ended_at, count(*) AS edits,
       count(*) FILTER (post_history_type_id >= 7) AS rollbacks, count(DISTINCT user_id) AS editors
FROM (SELECT *, count_if(opens) OVER (PARTITION BY post_id ORDER BY creation_date) AS burst
    FROM edits)
GROUP BY post_id, burst
