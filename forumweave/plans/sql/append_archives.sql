-- uses: load_posts
WITH highest AS (
    SELECT (SELECT coalesce(max(id), 0) FROM forum_users) AS user_id,
           (SELECT coalesce(max(id), 0) FROM forum_posts) AS post_id,
           coalesce(greatest((SELECT max(archive_version) FROM forum_users),
                             (SELECT max(archive_version) FROM forum_posts)), 0) AS archive
)
SELECT id, archive_version, original_id, owner_user_id, last_editor_user_id, parent_id,
       accepted_answer_id, false AS is_new
FROM forum_posts
UNION ALL
SELECT p.id + h.post_id, (p.archive_version + h.archive)::SMALLINT, p.original_id,
       p.owner_user_id + h.user_id, p.last_editor_user_id + h.user_id,
       q.id + h.post_id, a.id + h.post_id, true
FROM highest h, load_posts p
LEFT JOIN load_posts q ON q.archive_version = p.archive_version AND q.original_id = p.parent_id
LEFT JOIN load_posts a
    ON a.archive_version = p.archive_version AND a.original_id = p.accepted_answer_id
