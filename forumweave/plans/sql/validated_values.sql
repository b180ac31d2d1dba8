-- One row per record of a table file and declared column.
-- uses: parsed_lines, declared_columns, value_forms
SELECT l.line_id, c.*, v.field_value,
       coalesce(list_contains(v.invalid_as, c.data_type), false) AS is_invalid,
       coalesce(length(v.field_value) > c.max_length, false) AS is_too_long,
       v.field_value IS NULL OR (is_invalid AND c.data_type = 'timestamp_ntz') AS is_absent
FROM parsed_lines l
JOIN declared_columns c USING (file_name)
LEFT JOIN value_forms v ON v.line_id = l.line_id AND v.field_name = c.attribute
WHERE l.kind = 'record'
