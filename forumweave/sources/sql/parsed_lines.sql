-- Every line of an XML file with its kind and, for a record, its decoded attributes.
WITH pieces AS (
    SELECT *,
           regexp_extract_all(tag, ' ([^= ]+) *= *("[^"]*"|''[^'']*'')', 1) AS names,
           regexp_extract_all(tag, ' ([^= ]+) *= *("[^"]*"|''[^'']*'')', 2) AS quoted,
           list_transform(regexp_extract_all(tag, '&#(x?[0-9A-Fa-f]+);', 1),
                          lambda n: coalesce(try_cast(replace(n, 'x', '0x') AS BIGINT), 0)) AS codes
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(line_text,
                   '[ \t]*<row(\s+[\pL_:][\pL\pN_:.-]*\s*=\s*('
                   || '"([^"<&]|&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)*"|'
                   || '''([^''<&]|&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)*'''
                   || '))*\s*(/>|></row\s*>)[ \t]*')
                   AND NOT regexp_matches(line_text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
               THEN regexp_replace(line_text, '\r\n|[\t\r\n]', ' ', 'g') END AS tag
        FROM dump_lines
        WHERE ends_with(file_name, '.xml'))
),
kinds AS (
    SELECT *,
           CASE WHEN len(names) = len(list_distinct(names))
                     AND len(list_filter(codes, lambda c: NOT (
                         c IN (9, 10, 13) OR c BETWEEN 32 AND 55295
                         OR c BETWEEN 57344 AND 65533 OR c BETWEEN 65536 AND 1114111))) = 0
                THEN 'record'
                WHEN regexp_full_match(line_text,
                         '[ \t]*(\x{FEFF}?[ \t]*<\?xml\s[^<>?]*\?>'
                         || '|</?[\pL_:][\pL\pN_:.-]*\s*>)?[ \t]*')
                     AND NOT regexp_matches(line_text, '</?row\s*>')
                THEN 'frame'
                ELSE 'malformed' END AS kind
    FROM pieces
)
SELECT line_id, archive_version, file_name, file_name[:-5] AS table_name, line_text, kind,
       CASE WHEN kind = 'record' THEN map(names, list_transform(quoted, lambda v: coalesce(
           array_to_string(list_transform(regexp_extract_all(v[2:-2], '&[^;]*;|[^&]+'), lambda p:
               CASE WHEN p = '&lt;' THEN '<' WHEN p = '&gt;' THEN '>' WHEN p = '&amp;' THEN '&'
                    WHEN p = '&quot;' THEN '"' WHEN p = '&apos;' THEN ''''
                    WHEN p LIKE '&#%' THEN chr(replace(p[3:-2], 'x', '0x')::INTEGER)
                    ELSE p END), ''), ''))) END AS attributes
FROM kinds
