-- uses: xml_row_scan
SELECT table_name, field_name, count(*) AS present, max(length(field_value))::INTEGER AS max_length,
       count(DISTINCT field_value) AS distinct_values
FROM xml_row_scan
GROUP BY ALL
