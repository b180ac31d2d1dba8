-- uses: parsed_lines, reconciled_fields, value_forms
SELECT f.table_name, f.field_name, f.data_type,
       count(*) FILTER (NOT fails) AS typed_values, count(*) FILTER (fails) AS failed_values,
       any_value(records) - count(*) AS absent_values
FROM reconciled_fields f
JOIN value_forms v ON lower(v.table_name) = f.table_name AND v.field_name = f.field_name
JOIN (SELECT lower(table_name) AS name, count(*) AS records
      FROM parsed_lines WHERE kind = 'record' GROUP BY ALL) ON name = f.table_name,
LATERAL (SELECT coalesce(
    length(field_value) > try_cast(regexp_extract(data_type, '^varchar\((\d+)\)$', 1) AS BIGINT),
    list_contains(invalid_as, data_type) AND data_type <> 'uuid') AS fails)
GROUP BY ALL
