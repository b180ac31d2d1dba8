-- uses: user_actions
WITH moments AS (
    SELECT *, coalesce(creation_date > lag(creation_date)
        OVER (PARTITION BY user_id ORDER BY creation_date)
                                       + INTERVAL 30 MINUTE, true) AS opens
    FROM user_actions WHERE user_id IS NOT NULL
)
SELECT user_id, session_no, min(creation_date) AS started_at, max(creation_date) AS ended_at,
       count(*) FILTER (kind NOT IN ('comment', 'edit')) AS posts,
       count(*) FILTER (kind = 'comment') AS comments, count(*) FILTER (kind = 'edit') AS edits
FROM (SELECT *, (count_if(opens) OVER (PARTITION BY user_id ORDER BY creation_date))::INTEGER
    AS session_no
      FROM moments)
GROUP BY ALL
