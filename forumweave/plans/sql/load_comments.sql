-- uses: loaded_rows
SELECT id, keys['post_id'] AS post_id, v['score']::INTEGER AS score, v['text'] AS text,
       v['creation_date']::TIMESTAMP AS creation_date, keys['user_id'] AS user_id,
       v['user_display_name'] AS user_display_name
FROM loaded_rows WHERE table_name = 'comments'
