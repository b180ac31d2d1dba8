SELECT c.id AS comment_id, c.post_id, if(p.id IS NULL, 'pending', 'released') AS status,
       p.archive_version, p.post_type_id
FROM forum_comments c LEFT JOIN forum_posts p ON p.id = c.post_id
