-- Every attribute value with the types that it is not valid as.
-- uses: xml_row_scan
SELECT *,
       [CASE WHEN NOT is_number OR try_cast(field_value AS BIGINT) IS NULL THEN 'bigint' END,
        CASE WHEN NOT is_number OR try_cast(field_value AS INTEGER) IS NULL THEN 'int' END,
        CASE WHEN NOT is_number OR try_cast(field_value AS SMALLINT) IS NULL THEN 'smallint' END,
        CASE WHEN lower(field_value) NOT IN ('true', 'false') THEN 'boolean' END,
        CASE WHEN NOT regexp_full_match(field_value,
            '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
             THEN 'uuid' END,
        CASE WHEN NOT regexp_full_match(field_value,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}')
                  OR field_value LIKE '0000%' OR try_cast(field_value AS TIMESTAMP) IS NULL
             THEN 'timestamp_ntz' END] AS invalid_as
FROM (SELECT *, regexp_full_match(field_value, '-?[0-9]+') AS is_number FROM xml_row_scan)
