-- uses: parsed_lines, value_forms
SELECT l.line_id, l.archive_version, l.table_name,
       if(kind = 'record', 'staged', 'quarantined') AS status,
       field_value::BIGINT AS source_id, cardinality(attributes)::INTEGER AS attributes
FROM parsed_lines l
LEFT JOIN value_forms v
    ON v.line_id = l.line_id AND field_name = 'Id' AND NOT list_contains(invalid_as, 'bigint')
WHERE kind <> 'frame'
