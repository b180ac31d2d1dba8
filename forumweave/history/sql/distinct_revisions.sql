-- The revisions of titles, bodies and tags, without copies.
SELECT *, ['title', 'body', 'tags'][(post_history_type_id - 1) % 3 + 1] AS field
FROM forum_post_history
WHERE post_history_type_id BETWEEN 1 AND 9 AND post_id IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY post_id, post_history_type_id, revision_guid)
