-- uses: reconciled_fields
SELECT * FROM reconciled_fields
WHERE NOT (table_name IN ('users', 'posts') AND field_name IN ('OriginalId', 'ArchiveVersion'))
UNION ALL
SELECT table_name, unnest(['OriginalId', 'ArchiveVersion']), unnest(['bigint', 'smallint']),
       false, false, false, NULL
FROM (SELECT DISTINCT table_name FROM reconciled_fields WHERE table_name IN ('users', 'posts'))
