SELECT *, stored - actual AS difference
FROM (
    SELECT id AS post_id, 'score' AS counter, score::BIGINT AS stored,
           (SELECT count(*) FILTER (vote_type_id = 2) - count(*) FILTER (vote_type_id = 3)
            FROM forum_votes v WHERE v.post_id = p.id) AS actual
    FROM forum_posts p
    UNION ALL
    SELECT id, 'comment_count', comment_count,
           (SELECT count(*) FROM forum_comments c WHERE c.post_id = p.id)
    FROM forum_posts p
    UNION ALL
    SELECT id, 'answer_count', answer_count,
           (SELECT count(*) FROM forum_posts a WHERE a.parent_id = p.id AND a.post_type_id = 2)
    FROM forum_posts p WHERE post_type_id = 1)
WHERE stored IS DISTINCT FROM actual
