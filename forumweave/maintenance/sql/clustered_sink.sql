WITH lookups(table_name, lookup_column, keys) AS (
    SELECT 'users', 'reputation', list(reputation::BIGINT) FROM forum_users
    UNION ALL SELECT 'badges', 'user_id', list(user_id) FROM forum_badges
    UNION ALL SELECT 'posts', 'post_type_id', list(post_type_id) FROM forum_posts
    UNION ALL SELECT 'tags', 'count', list(count) FROM forum_tags
    UNION ALL SELECT 'post_links', 'post_id', list(post_id) FROM forum_post_links
    UNION ALL SELECT 'post_history', 'post_id', list(post_id) FROM forum_post_history
    UNION ALL SELECT 'comments', 'post_id', list(post_id) FROM forum_comments
    UNION ALL SELECT 'votes', 'post_id', list(post_id) FROM forum_votes
)
SELECT table_name, lookup_column, coalesce(len(keys), 0) AS row_count,
       coalesce(len(keys) - list_count(keys), 0) AS null_keys,
       coalesce(list_unique(keys), 0)::BIGINT AS distinct_keys,
       list_min(keys) AS min_key, list_max(keys) AS max_key
FROM lookups
