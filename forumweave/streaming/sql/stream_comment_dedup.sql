SELECT DISTINCT post_id, user_id, creation_date, text FROM forum_comments
