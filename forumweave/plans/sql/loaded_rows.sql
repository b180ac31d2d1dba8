-- The accepted records, with each reference's new key in the map named keys.
-- uses: validated_lines
SELECT r.table_name, r.id, r.original_id, r.archive_version, r.line_id, r.v, k.keys
FROM validated_lines r
LEFT JOIN (
    SELECT c.line_id, map_from_entries(list((c.entry.key, p.id))) AS keys
    FROM (SELECT line_id, archive_version, unnest(map_entries(v)) AS entry FROM validated_lines) c
    JOIN validated_lines p
        ON p.reason IS NULL AND p.archive_version = c.archive_version
        AND p.original_id = try_cast(c.entry.value AS BIGINT)
        AND p.table_name = CASE WHEN c.entry.key LIKE '%user_id' THEN 'users'
                                WHEN c.entry.key SIMILAR TO '.*(post|parent|answer)_id'
                                    THEN 'posts' END
    GROUP BY c.line_id) k USING (line_id)
WHERE r.reason IS NULL
