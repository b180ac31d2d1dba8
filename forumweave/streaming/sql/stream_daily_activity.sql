-- uses: user_actions
SELECT creation_date::DATE AS day, kind, count(*) AS events, count(DISTINCT user_id) AS users
FROM (FROM user_actions UNION ALL SELECT user_id, creation_date, 'vote' FROM forum_votes)
WHERE kind <> 'edit' AND creation_date IS NOT NULL
GROUP BY ALL
