-- The records and malformed lines of the table files: their valid values as v, the reason for
-- refusing them, and otherwise the id that they get.
-- uses: parsed_lines, declared_columns, validated_values
WITH sound AS (
    SELECT l.line_id, l.archive_version, l.file_name, l.line_text, t.table_name, j.v,
           j.v['id']::BIGINT AS original_id, if(l.kind = 'malformed', 'malformed', j.fault) AS fault
    FROM parsed_lines l
    JOIN (SELECT DISTINCT table_name, file_name FROM declared_columns) t USING (file_name)
    LEFT JOIN (
        SELECT line_id,
               map_from_entries(list((column_name, if(is_invalid, NULL, field_value)))) AS v,
               CASE WHEN bool_or(is_invalid AND data_type <> 'timestamp_ntz') THEN 'invalid_value'
                    WHEN bool_or(is_too_long) THEN 'too_long'
                    WHEN bool_or(is_absent AND is_mandatory) THEN 'missing_value' END AS fault
        FROM validated_values GROUP BY line_id) j USING (line_id)
    WHERE l.kind <> 'frame'
),
parents AS (
    SELECT table_name, archive_version, original_id, min(line_id) AS first_line
    FROM sound WHERE fault IS NULL AND table_name IN ('users', 'posts') GROUP BY ALL
),
validated AS (
    SELECT s.*,
           CASE WHEN s.fault IS NOT NULL THEN s.fault
                WHEN s.table_name IN ('badges', 'comments', 'post_links') AND p.first_line IS NULL
                THEN 'orphan'
                WHEN own.first_line < s.line_id THEN 'repeated_id' END AS reason
    FROM sound s
    LEFT JOIN parents own USING (table_name, archive_version, original_id)
    LEFT JOIN parents p
        ON p.archive_version = s.archive_version
        AND p.table_name = if(s.table_name = 'badges', 'users', 'posts')
        AND p.original_id = s.v[if(s.table_name = 'badges', 'user_id', 'post_id')]::BIGINT
)
SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
              PARTITION BY table_name, reason ORDER BY archive_version, line_id) END AS id
FROM validated
