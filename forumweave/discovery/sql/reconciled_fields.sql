-- The observed fields of the described tables, with what the two catalogs say about them.
-- uses: parsed_lines, xml_row_scan
WITH specs AS (
    SELECT DISTINCT ON (lower(table_name), field_name) * FROM field_specs ORDER BY entry_id
),
declared AS (
    SELECT DISTINCT ON (lower(table_name), field_name) * FROM field_types ORDER BY entry_id
)
SELECT o.table_name, o.field_name,
       CASE WHEN o.field_name = 'Id' THEN 'bigint'
            WHEN o.field_name IN ('IsRequired', 'IsModeratorOnly') THEN 'boolean'
            ELSE coalesce(d.data_type, s.data_type,
                          if(contains(lower(o.field_name), 'id'), 'bigint', 'string'))
       END AS data_type,
       o.field_name <> 'Id' AND coalesce(d.is_nullable, true) AS is_nullable,
       coalesce(s.is_indexed, false) AS is_indexed,
       o.field_name = 'Id' OR coalesce(s.primary_key, false) AS primary_key,
       CASE WHEN lower(trim(split_part(s.foreign_key, '(', 1)))
                 IN (SELECT lower(table_name) FROM parsed_lines WHERE kind = 'record')
            THEN s.foreign_key END AS foreign_key
FROM (SELECT DISTINCT lower(table_name) AS table_name, field_name FROM xml_row_scan) o
LEFT JOIN specs s ON lower(s.table_name) = o.table_name AND s.field_name = o.field_name
LEFT JOIN declared d ON lower(d.table_name) = o.table_name AND d.field_name = o.field_name
WHERE o.table_name IN (SELECT lower(table_name) FROM field_specs)
