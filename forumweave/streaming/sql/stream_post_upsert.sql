SELECT DISTINCT ON (archive_version, original_id)
       archive_version, original_id, change_id, changed_at, is_deleted, post_type_id, score,
       view_count, owner_original_id, title, tags
FROM post_changes ORDER BY changed_at DESC, change_id DESC
