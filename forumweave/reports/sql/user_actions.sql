-- Every post, comment and edit with its user and time.
SELECT owner_user_id AS user_id, creation_date,
       CASE post_type_id WHEN 1 THEN 'question' WHEN 2 THEN 'answer' ELSE 'other_post' END AS kind
FROM forum_posts
UNION ALL SELECT user_id, creation_date, 'comment' FROM forum_comments
UNION ALL
SELECT user_id, creation_date, 'edit' FROM forum_post_history
WHERE post_history_type_id BETWEEN 4 AND 9
