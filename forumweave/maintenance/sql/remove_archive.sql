-- uses: reference_columns
WITH fates AS (
    SELECT table_name, row_id, count(*) FILTER (parent_archive = 1) AS into_archive,
           coalesce(bool_or(parent_archive = 1
               AND (column_name = 'post_id' OR table_name = 'badges')), false)
           OR (table_name = 'posts' AND row_id IN (SELECT id FROM forum_posts
               WHERE archive_version = 1))
               AS is_deleted
    FROM reference_columns GROUP BY table_name, row_id
    UNION ALL SELECT 'users', id, 0, archive_version = 1 FROM forum_users
    UNION ALL SELECT 'users', NULL, 0, false
)
SELECT table_name, count(row_id) AS rows_before, count(row_id) FILTER (is_deleted) AS rows_deleted,
       count(row_id) FILTER (NOT is_deleted) AS rows_after,
       sum(if(is_deleted, 0, into_archive))::BIGINT AS references_nulled
FROM fates
GROUP BY table_name
