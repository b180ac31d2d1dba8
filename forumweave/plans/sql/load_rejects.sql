-- uses: validated_lines
SELECT line_id, archive_version, file_name, reason, line_text FROM validated_lines
WHERE reason IS NOT NULL
