-- Only the references among posts can dangle; all others are remapped or null.
-- uses: declared_columns, validated_lines, finalize_warehouse
SELECT t.table_name,
       if(t.file_name IN (SELECT file_name FROM dump_lines), 'loaded', 'missing') AS status,
       count(line_id) AS lines_read, count(id) AS rows_written, count(reason) AS rows_rejected,
       if(t.table_name = 'posts',
          (SELECT count(*) FILTER (parent_status = 'dangling')
                  + count(*) FILTER (accepted_status = 'dangling') FROM finalize_warehouse),
          0) AS dangling_refs
FROM (SELECT DISTINCT table_name, file_name FROM declared_columns) t
LEFT JOIN validated_lines USING (table_name)
GROUP BY t.table_name, t.file_name
