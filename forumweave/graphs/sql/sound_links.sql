-- The links between two different posts that both exist.
SELECT * FROM forum_post_links
WHERE post_id <> related_post_id
  AND post_id IN (SELECT id FROM forum_posts) AND related_post_id IN (SELECT id FROM forum_posts)
