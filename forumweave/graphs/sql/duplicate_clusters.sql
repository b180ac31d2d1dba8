-- uses: sound_links
WITH RECURSIVE edges AS (
    SELECT unnest([post_id, related_post_id]) AS a, unnest([related_post_id, post_id]) AS b
    FROM sound_links WHERE link_type_id = 3
),
reach AS (
    SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
)
SELECT a AS post_id, min(b) AS cluster_id, count(*) AS cluster_size,
       coalesce(sum(view_count), 0)::BIGINT AS cluster_views
FROM reach JOIN forum_posts ON id = b
GROUP BY a
