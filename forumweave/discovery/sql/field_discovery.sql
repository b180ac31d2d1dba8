-- uses: parsed_lines, xml_row_scan
SELECT table_name, field_name, count(*) AS records_with_field, table_records,
       list_sort(list(DISTINCT archive_version)) AS archives,
       count(DISTINCT archive_version) < table_archives AS drifts
FROM xml_row_scan
JOIN (SELECT table_name, count(*) AS table_records,
    count(DISTINCT archive_version) AS table_archives
      FROM parsed_lines WHERE kind = 'record' GROUP BY ALL) USING (table_name)
GROUP BY table_name, field_name, table_records, table_archives
