-- uses: user_actions
SELECT u.id AS user_id, count(*) FILTER (kind = 'question') AS questions,
       count(*) FILTER (kind = 'answer') AS answers, count(*) FILTER (kind = 'comment') AS comments,
       count(*) FILTER (kind = 'edit') AS edits,
       (SELECT count(*) FROM forum_badges b WHERE b.user_id = u.id) AS badges,
       count(DISTINCT a.creation_date::DATE) AS active_days, max(a.creation_date) AS last_action,
       rank() OVER (ORDER BY count(kind) DESC) AS activity_rank
FROM forum_users u LEFT JOIN user_actions a ON a.user_id = u.id AND kind <> 'other_post'
GROUP BY u.id
