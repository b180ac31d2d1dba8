-- uses: reference_columns
SELECT table_name, column_name, parent_table, count(referenced_id) AS checked,
       count(referenced_id) FILTER (parent_archive IS NULL) AS violations,
       count(DISTINCT referenced_id) FILTER (parent_archive IS NULL) AS missing_keys
FROM reference_columns
GROUP BY ALL
