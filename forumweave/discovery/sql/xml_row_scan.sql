-- uses: parsed_lines
SELECT line_id, archive_version, table_name,
       unnest(map_keys(attributes)) AS field_name, unnest(map_values(attributes)) AS field_value
FROM parsed_lines
