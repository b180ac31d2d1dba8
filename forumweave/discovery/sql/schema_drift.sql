-- uses: field_discovery, declared_columns
SELECT table_name, field_name,
       CASE WHEN records_with_field > 0 THEN 'undeclared'
            WHEN is_mandatory THEN 'mandatory_but_absent' ELSE 'absent' END AS finding,
       coalesce(records_with_field, 0) AS records_with_field
FROM field_discovery f
FULL JOIN (SELECT file_name[:-5] AS table_name, attribute AS field_name, is_mandatory
           FROM declared_columns) USING (table_name, field_name)
WHERE is_mandatory IS NULL OR f.records_with_field IS NULL
