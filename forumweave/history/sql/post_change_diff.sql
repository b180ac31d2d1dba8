WITH states AS (
    SELECT change_id, archive_version, original_id, changed_at,
           if(is_deleted, [NULL, NULL, NULL, NULL],
               [score::VARCHAR, view_count::VARCHAR, title, tags])
               AS state
    FROM (SELECT DISTINCT * FROM post_changes)
),
steps AS (
    SELECT s.*, coalesce(
               lag(state) OVER (PARTITION BY archive_version, original_id ORDER BY changed_at,
                   change_id),
               [p.score::VARCHAR, p.view_count::VARCHAR, p.title, p.tags]) AS earlier
    FROM states s
    LEFT JOIN (SELECT DISTINCT ON (archive_version, original_id) * FROM forum_posts ORDER BY id) p
        USING (archive_version, original_id)
)
SELECT * FROM (
    SELECT change_id, archive_version, original_id,
           unnest(['score', 'view_count', 'title', 'tags']) AS field,
           unnest(earlier) AS old_value, unnest(state) AS new_value
    FROM steps)
WHERE old_value IS DISTINCT FROM new_value
