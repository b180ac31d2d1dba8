-- uses: loaded_rows
SELECT id, keys['user_id'] AS user_id, v['name'] AS name, v['date']::TIMESTAMP AS date,
       v['class']::SMALLINT AS class, v['tag_based']::BOOLEAN AS tag_based
FROM loaded_rows WHERE table_name = 'badges'
