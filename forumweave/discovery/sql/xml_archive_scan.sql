-- uses: parsed_lines
SELECT archive_version, table_name,
       count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (kind = 'frame') AS frame_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       (max(length(line_text)) FILTER (kind = 'record'))::INTEGER AS longest_record
FROM parsed_lines
GROUP BY ALL
