-- uses: loaded_rows
SELECT id, v['tag_name'] AS tag_name, v['count']::INTEGER AS count,
       v['is_required']::BOOLEAN AS is_required, keys['excerpt_post_id'] AS excerpt_post_id,
       keys['wiki_post_id'] AS wiki_post_id, v['is_moderator_only']::BOOLEAN AS is_moderator_only
FROM loaded_rows WHERE table_name = 'tags'
