-- uses: loaded_rows
SELECT id, original_id, archive_version, v['reputation']::INTEGER AS reputation,
       v['creation_date']::TIMESTAMP AS creation_date, v['display_name'] AS display_name,
       v['last_access_date']::TIMESTAMP AS last_access_date, v['website_url'] AS website_url,
       v['location'] AS location, v['about_me'] AS about_me, v['views']::INTEGER AS views,
       v['up_votes']::INTEGER AS up_votes, v['down_votes']::INTEGER AS down_votes,
       v['account_id']::BIGINT AS account_id
FROM loaded_rows WHERE table_name = 'users'
