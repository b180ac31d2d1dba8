-- uses: loaded_rows
SELECT id, v['post_history_type_id']::SMALLINT AS post_history_type_id, keys['post_id'] AS post_id,
       lower(v['revision_guid']) AS revision_guid, v['creation_date']::TIMESTAMP AS creation_date,
       keys['user_id'] AS user_id, v['text'] AS text, v['content_license'] AS content_license,
       v['comment'] AS comment, v['user_display_name'] AS user_display_name
FROM loaded_rows WHERE table_name = 'post_history'
