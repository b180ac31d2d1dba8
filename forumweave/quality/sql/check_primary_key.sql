-- uses: parsed_lines, declared_columns, validated_values
WITH ids AS (
    SELECT j.table_name, l.archive_version, if(is_invalid, NULL, field_value)::BIGINT AS id,
           count(*) AS n,
           count(DISTINCT list_sort(list_filter(map_entries(attributes), lambda e: e.key <> 'Id')))
               AS variants
    FROM validated_values j JOIN parsed_lines l USING (line_id)
    WHERE column_name = 'id'
    GROUP BY ALL
)
SELECT table_name, archive_version, sum(n)::BIGINT AS records,
       sum(if(id IS NULL, n, 0))::BIGINT AS missing_ids,
       count(id) FILTER (n > 1) AS repeated_ids,
       sum(if(id IS NULL, 0, n - 1))::BIGINT AS surplus_records,
       count(id) FILTER (variants > 1) AS conflicting_ids
FROM ids
GROUP BY ALL
