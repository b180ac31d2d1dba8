-- uses: declared_columns, validated_values
SELECT table_name, column_name, count(line_id) AS records, count(*) FILTER (is_absent) AS violations
FROM declared_columns c LEFT JOIN validated_values USING (table_name, column_name)
WHERE c.is_mandatory
GROUP BY ALL
