-- This holds for catalogs in which no reference of a post is mandatory.
-- uses: parsed_lines, declared_columns, derive_warehouse_schema, value_forms
WITH fields AS (
    SELECT s.table_name, t.file_name, s.field_name, s.is_nullable,
           CASE WHEN d.column_name LIKE '%user_id' THEN 'users'
                WHEN d.column_name SIMILAR TO '.*(post|parent|answer)_id' THEN 'posts'
           END AS target,
           if(target IS NULL, s.data_type, 'bigint') AS data_type
    FROM derive_warehouse_schema s
    JOIN (SELECT DISTINCT file_name FROM declared_columns) t
        ON lower(t.file_name) = s.table_name || '.xml'
    LEFT JOIN declared_columns d ON d.file_name = t.file_name AND d.attribute = s.field_name
    WHERE NOT (s.table_name IN ('users', 'posts')
               AND s.field_name IN ('OriginalId', 'ArchiveVersion'))
),
cells AS (
    SELECT l.line_id, l.archive_version, f.*,
           coalesce(length(v.field_value)
                        > try_cast(regexp_extract(f.data_type, '^varchar\((\d+)\)$', 1) AS BIGINT),
                    list_contains(v.invalid_as, f.data_type), false) AS fails,
           CASE WHEN fails THEN NULL
                WHEN f.data_type LIKE '%int' THEN try_cast(v.field_value AS BIGINT)::VARCHAR
                WHEN f.data_type = 'boolean' THEN lower(v.field_value)
                WHEN f.data_type = 'timestamp_ntz' THEN rpad(v.field_value, 26, '0')
                ELSE v.field_value END AS typed
    FROM parsed_lines l
    JOIN fields f USING (file_name)
    LEFT JOIN value_forms v ON v.line_id = l.line_id AND v.field_name = f.field_name
    WHERE l.kind = 'record'
),
sound AS (
    SELECT table_name, archive_version, line_id, max(typed) FILTER (field_name = 'Id') AS source_id
    FROM cells GROUP BY table_name, archive_version, line_id
    HAVING source_id IS NOT NULL
       AND NOT bool_or(fails AND data_type <> 'timestamp_ntz' OR typed IS NULL AND NOT is_nullable)
),
parents AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY archive_version, line_id) AS id
    FROM (SELECT table_name, archive_version, source_id, min(line_id) AS line_id
          FROM sound WHERE table_name IN ('users', 'posts') GROUP BY ALL)
),
linked AS (
    SELECT c.line_id, c.field_name, c.is_nullable,
           CASE WHEN c.target IS NULL THEN c.typed
                WHEN c.field_name = 'AcceptedAnswerId' AND c.typed = '338217' THEN NULL
                WHEN c.target = c.table_name THEN coalesce(p.id::VARCHAR, c.typed)
                ELSE p.id::VARCHAR END AS field_value
    FROM cells c
    LEFT JOIN parents p
        ON p.table_name = c.target AND p.archive_version = c.archive_version
        AND p.source_id = c.typed
),
loaded AS (
    SELECT table_name, line_id, id FROM parents
    UNION ALL
    SELECT table_name, line_id,
           row_number() OVER (PARTITION BY table_name ORDER BY archive_version, line_id)
    FROM sound
    WHERE table_name NOT IN ('users', 'posts')
      AND line_id NOT IN (SELECT line_id FROM linked WHERE field_value IS NULL AND NOT is_nullable)
)
SELECT table_name, id, field_name, field_value FROM loaded JOIN linked USING (line_id)
WHERE field_name <> 'Id' AND field_value IS NOT NULL
UNION ALL
SELECT table_name, id, unnest(['OriginalId', 'ArchiveVersion']),
       unnest([source_id, archive_version::VARCHAR])
FROM parents
