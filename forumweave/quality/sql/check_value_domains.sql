-- uses: declared_columns, validated_values
SELECT table_name, column_name,
       CASE WHEN c.max_length IS NOT NULL THEN 'length' WHEN c.data_type LIKE '%int' THEN 'integer'
            ELSE replace(c.data_type, '_ntz', '') END AS rule,
       count(field_value) AS checked, count(*) FILTER (is_invalid OR is_too_long) AS violations
FROM declared_columns c LEFT JOIN validated_values USING (table_name, column_name)
WHERE c.data_type <> 'string'
GROUP BY ALL
