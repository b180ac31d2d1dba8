SELECT p.archive_version, p.original_id AS source_id, p.post_type_id, p.creation_date,
       o.original_id AS owner_source_id, e.original_id AS editor_source_id,
       q.original_id AS parent_source_id, a.original_id AS accepted_source_id,
       regexp_replace(p.title, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g') AS title,
       regexp_replace(p.body, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g') AS body
FROM forum_posts p
LEFT JOIN forum_users o ON o.id = p.owner_user_id AND o.archive_version = p.archive_version
LEFT JOIN forum_users e ON e.id = p.last_editor_user_id AND e.archive_version = p.archive_version
LEFT JOIN forum_posts q ON q.id = p.parent_id AND q.archive_version = p.archive_version
LEFT JOIN forum_posts a ON a.id = p.accepted_answer_id AND a.archive_version = p.archive_version
