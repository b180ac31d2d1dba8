SELECT 'users' AS table_name, archive_version, original_id, min(id) AS id
FROM forum_users GROUP BY ALL
UNION ALL
SELECT 'posts', archive_version, original_id, min(id) FROM forum_posts GROUP BY ALL
