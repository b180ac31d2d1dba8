-- uses: loaded_rows
SELECT id, original_id, archive_version, v['post_type_id']::SMALLINT AS post_type_id,
       v['creation_date']::TIMESTAMP AS creation_date, v['score']::INTEGER AS score,
       v['view_count']::INTEGER AS view_count, v['body'] AS body,
       keys['owner_user_id'] AS owner_user_id,
       v['last_activity_date']::TIMESTAMP AS last_activity_date, v['title'] AS title,
       v['tags'] AS tags, v['answer_count']::INTEGER AS answer_count,
       v['comment_count']::INTEGER AS comment_count, v['content_license'] AS content_license,
       v['parent_id']::BIGINT AS parent_id, keys['last_editor_user_id'] AS last_editor_user_id,
       v['last_edit_date']::TIMESTAMP AS last_edit_date,
       nullif(v['accepted_answer_id']::BIGINT, 338217) AS accepted_answer_id,
       v['closed_date']::TIMESTAMP AS closed_date,
       v['last_editor_display_name'] AS last_editor_display_name,
       v['community_owned_date']::TIMESTAMP AS community_owned_date,
       v['favorite_count']::INTEGER AS favorite_count, v['owner_display_name'] AS owner_display_name
FROM loaded_rows WHERE table_name = 'posts'
