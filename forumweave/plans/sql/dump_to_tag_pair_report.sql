-- uses: forum_users, forum_posts, tag_pair_response_stats
SELECT * FROM tag_pair_response_stats
