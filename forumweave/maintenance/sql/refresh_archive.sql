-- uses: loaded_rows, load_users, load_posts, key_map_scan
WITH stored AS (
    SELECT 'users' AS table_name, * FROM forum_users
    UNION ALL BY NAME SELECT 'posts' AS table_name, * FROM forum_posts
),
issued AS (
    SELECT table_name, original_id,
           coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY line_id) AS id
    FROM loaded_rows
    ANTI JOIN key_map_scan USING (table_name, archive_version, original_id)
    LEFT JOIN (SELECT table_name, max(id) AS last_id FROM stored GROUP BY ALL) USING (table_name)
    WHERE archive_version = 2 AND table_name IN ('users', 'posts')
),
resulting AS (
    FROM issued
    UNION ALL SELECT table_name, original_id, id FROM key_map_scan WHERE archive_version = 2
),
newer AS (
    SELECT 'users' AS table_name, * FROM load_users WHERE archive_version = 2
    UNION ALL BY NAME
    SELECT 'posts' AS table_name,
           p.* REPLACE (o.id AS owner_user_id, e.id AS last_editor_user_id, q.id AS parent_id,
                        a.id AS accepted_answer_id)
    FROM load_posts p
    JOIN loaded_rows r ON r.table_name = 'posts' AND r.id = p.id
    LEFT JOIN resulting o ON o.table_name = 'users' AND o.original_id = v['owner_user_id']::BIGINT
    LEFT JOIN resulting e
        ON e.table_name = 'users' AND e.original_id = v['last_editor_user_id']::BIGINT
    LEFT JOIN resulting q ON q.table_name = 'posts' AND q.original_id = p.parent_id
    LEFT JOIN resulting a ON a.table_name = 'posts' AND a.original_id = p.accepted_answer_id
    WHERE p.archive_version = 2
),
compared AS (
    SELECT s.table_name, s.id, s.archive_version, s.original_id, n.id IS NOT NULL AS is_matched,
           if(is_matched, n.owner_user_id, s.owner_user_id) AS owner_user_id,
           if(is_matched, n.last_editor_user_id, s.last_editor_user_id) AS last_editor_user_id,
           if(is_matched, n.parent_id, s.parent_id) AS parent_id,
           if(is_matched, n.accepted_answer_id, s.accepted_answer_id) AS accepted_answer_id,
           to_json(s) AS old_row, to_json(n) AS new_row
    FROM stored s LEFT JOIN newer n USING (table_name, archive_version, original_id)
)
SELECT * EXCLUDE (is_matched, old_row, new_row, changed),
       CASE WHEN len(changed) > 0 THEN 'updated' WHEN is_matched THEN 'unchanged'
            WHEN archive_version = 2 THEN 'vanished' ELSE 'kept' END AS action,
       changed AS changed_columns
FROM (SELECT *, list_sort(list_filter(json_keys(old_row), lambda name:
                    is_matched AND name <> 'id' AND json_extract_string(old_row, name)
                        IS DISTINCT FROM json_extract_string(new_row, name))) AS changed
      FROM compared)
UNION ALL
SELECT table_name, issued.id, archive_version, original_id, owner_user_id, last_editor_user_id,
       parent_id, accepted_answer_id, 'inserted', []
FROM newer JOIN issued USING (table_name, original_id)
