-- uses: loaded_rows
SELECT id, keys['post_id'] AS post_id, v['vote_type_id']::SMALLINT AS vote_type_id,
       v['creation_date']::TIMESTAMP AS creation_date, keys['user_id'] AS user_id,
       v['bounty_amount']::INTEGER AS bounty_amount
FROM loaded_rows WHERE table_name = 'votes'
