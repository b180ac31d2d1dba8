-- One row per row of the warehouse and reference column, and one without a row for each column.
WITH refs(table_name, column_name, row_id, referenced_id) AS (
    SELECT 'badges', 'user_id', id, user_id
    FROM (FROM forum_badges UNION ALL BY NAME SELECT NULL AS id)
    UNION ALL
    SELECT 'posts', unnest(['owner_user_id', 'last_editor_user_id', 'parent_id',
        'accepted_answer_id']),
           id, unnest([owner_user_id, last_editor_user_id, parent_id, accepted_answer_id])
    FROM (FROM forum_posts UNION ALL BY NAME SELECT NULL AS id)
    UNION ALL
    SELECT 'tags', unnest(['excerpt_post_id', 'wiki_post_id']), id,
           unnest([excerpt_post_id, wiki_post_id])
    FROM (FROM forum_tags UNION ALL BY NAME SELECT NULL AS id)
    UNION ALL
    SELECT 'post_links', unnest(['post_id', 'related_post_id']), id,
           unnest([post_id, related_post_id])
    FROM (FROM forum_post_links UNION ALL BY NAME SELECT NULL AS id)
    UNION ALL
    SELECT 'post_history', unnest(['post_id', 'user_id']), id, unnest([post_id, user_id])
    FROM (FROM forum_post_history UNION ALL BY NAME SELECT NULL AS id)
    UNION ALL
    SELECT 'comments', unnest(['post_id', 'user_id']), id, unnest([post_id, user_id])
    FROM (FROM forum_comments UNION ALL BY NAME SELECT NULL AS id)
    UNION ALL
    SELECT 'votes', unnest(['post_id', 'user_id']), id, unnest([post_id, user_id])
    FROM (FROM forum_votes UNION ALL BY NAME SELECT NULL AS id)
)
SELECT r.*, if(column_name LIKE '%user_id', 'users', 'posts') AS parent_table,
       p.archive_version AS parent_archive
FROM refs r
LEFT JOIN (SELECT true AS is_user, id, archive_version FROM forum_users
           UNION ALL SELECT false, id, archive_version FROM forum_posts) p
    ON p.id = referenced_id AND p.is_user = (column_name LIKE '%user_id')
