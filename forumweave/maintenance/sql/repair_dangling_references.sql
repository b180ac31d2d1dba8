-- uses: reference_columns
SELECT table_name, column_name, parent_table, count(referenced_id) AS references_before,
       count(parent_archive) FILTER (NOT is_orphan) AS references_after
FROM (SELECT *, bool_or(parent_archive IS NULL AND table_name || '.' || column_name
                        IN ('badges.user_id', 'comments.post_id', 'post_links.post_id'))
                    OVER (PARTITION BY table_name, row_id) AS is_orphan
      FROM reference_columns)
GROUP BY ALL
