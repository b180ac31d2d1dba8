WITH users AS (
    SELECT id, min(id) OVER (PARTITION BY archive_version, original_id) AS survivor FROM forum_users
),
posts AS (
    SELECT *, min(id) OVER (PARTITION BY archive_version, original_id) AS survivor FROM forum_posts
)
SELECT id, archive_version, original_id,
       coalesce((SELECT survivor FROM users WHERE id = p.owner_user_id), owner_user_id)
           AS owner_user_id,
       coalesce((SELECT survivor FROM users WHERE id = p.last_editor_user_id), last_editor_user_id)
           AS last_editor_user_id,
       coalesce((SELECT survivor FROM posts WHERE id = p.parent_id), parent_id) AS parent_id,
       coalesce((SELECT survivor FROM posts WHERE id = p.accepted_answer_id), accepted_answer_id)
           AS accepted_answer_id,
       (SELECT count(*) - 1 FROM posts WHERE survivor = p.id) AS copies_removed,
       (SELECT count(*) FROM forum_comments JOIN posts t ON t.id = post_id WHERE t.survivor = p.id)
           AS comments,
       (SELECT count(*) FROM forum_votes JOIN posts t ON t.id = post_id WHERE t.survivor = p.id)
           AS votes
FROM posts p WHERE id = survivor
