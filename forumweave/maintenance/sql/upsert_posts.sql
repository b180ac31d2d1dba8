WITH latest AS (
    SELECT DISTINCT ON (archive_version, original_id) *,
           (SELECT min(id) FROM forum_users u
            WHERE u.archive_version = c.archive_version AND u.original_id = c.owner_original_id)
                AS owner
    FROM post_changes c ORDER BY changed_at DESC, change_id DESC
)
SELECT id, archive_version, original_id, post_type_id, creation_date, score, view_count,
       owner_user_id, title, tags, 'kept' AS action
FROM forum_posts ANTI JOIN latest USING (archive_version, original_id)
UNION ALL
SELECT coalesce(p.id, (SELECT coalesce(max(id), 0) FROM forum_posts)
                      + row_number() OVER (PARTITION BY p.id ORDER BY archive_version,
                          original_id)),
       archive_version, original_id, c.post_type_id, c.creation_date, c.score, c.view_count,
       c.owner, c.title, c.tags, if(p.id IS NULL, 'inserted', 'updated')
FROM latest c LEFT JOIN forum_posts p USING (archive_version, original_id)
WHERE NOT c.is_deleted
