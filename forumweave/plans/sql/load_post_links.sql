-- uses: loaded_rows
SELECT id, v['creation_date']::TIMESTAMP AS creation_date, keys['post_id'] AS post_id,
       keys['related_post_id'] AS related_post_id, v['link_type_id']::SMALLINT AS link_type_id
FROM loaded_rows WHERE table_name = 'post_links'
