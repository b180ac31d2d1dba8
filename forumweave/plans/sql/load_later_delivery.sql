-- uses: validated_lines, key_map_scan
WITH stored AS (
    SELECT 'badges' AS table_name, id, user_id, date AS creation_date FROM forum_badges
    UNION ALL BY NAME
    SELECT 'tags' AS table_name, id, excerpt_post_id AS post_id, wiki_post_id AS related_post_id
    FROM forum_tags
    UNION ALL BY NAME
    SELECT 'post_links' AS table_name, id, post_id, related_post_id, creation_date
    FROM forum_post_links
    UNION ALL BY NAME
    SELECT 'post_history' AS table_name, id, post_id, user_id, creation_date FROM forum_post_history
    UNION ALL BY NAME
    SELECT 'comments' AS table_name, id, post_id, user_id, creation_date FROM forum_comments
    UNION ALL BY NAME
    SELECT 'votes' AS table_name, id, post_id, user_id, creation_date FROM forum_votes
),
delivered AS (
    SELECT l.table_name, l.archive_version, l.line_id, p.id AS post_id, r.id AS related_post_id,
           u.id AS user_id, coalesce(v['creation_date'], v['date'])::TIMESTAMP AS creation_date
    FROM validated_lines l
    LEFT JOIN key_map_scan p ON p.table_name = 'posts' AND p.archive_version = l.archive_version
        AND p.original_id = coalesce(v['post_id'], v['excerpt_post_id'])::BIGINT
    LEFT JOIN key_map_scan r ON r.table_name = 'posts' AND r.archive_version = l.archive_version
        AND r.original_id = coalesce(v['related_post_id'], v['wiki_post_id'])::BIGINT
    LEFT JOIN key_map_scan u ON u.table_name = 'users' AND u.archive_version = l.archive_version
        AND u.original_id = v['user_id']::BIGINT
    WHERE l.fault IS NULL AND l.table_name NOT IN ('users', 'posts')
      AND (l.table_name <> 'badges' OR u.id IS NOT NULL)
      AND (l.table_name NOT IN ('comments', 'post_links') OR p.id IS NOT NULL)
)
SELECT table_name, id, post_id, related_post_id, user_id, creation_date, false AS is_new FROM stored
UNION ALL
SELECT table_name,
       coalesce(last_id, 0)
           + row_number() OVER (PARTITION BY table_name ORDER BY archive_version, line_id),
       post_id, related_post_id, user_id, creation_date, true
FROM delivered
LEFT JOIN (SELECT table_name, max(id) AS last_id FROM stored GROUP BY ALL) USING (table_name)
