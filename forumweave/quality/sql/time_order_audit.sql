WITH pairs(rule, row_id, referenced_id, own, theirs) AS (
    SELECT 'answer_before_parent', a.id, p.id, a.creation_date, p.creation_date
    FROM forum_posts a JOIN forum_posts p ON p.id = a.parent_id WHERE a.post_type_id = 2
    UNION ALL
    SELECT 'post_before_owner', p.id, u.id, p.creation_date, u.creation_date
    FROM forum_posts p JOIN forum_users u ON u.id = p.owner_user_id
    UNION ALL
    SELECT 'comment_before_post', c.id, p.id, c.creation_date, p.creation_date
    FROM forum_comments c JOIN forum_posts p ON p.id = c.post_id
    UNION ALL
    SELECT 'vote_before_post', v.id, p.id, v.creation_date::DATE, p.creation_date::DATE
    FROM forum_votes v JOIN forum_posts p ON p.id = v.post_id
    UNION ALL
    SELECT 'badge_before_user', b.id, u.id, b.date, u.creation_date
    FROM forum_badges b JOIN forum_users u ON u.id = b.user_id
)
SELECT rule, row_id, referenced_id, (epoch_us(theirs) - epoch_us(own)) / 3.6e9 AS hours_early
FROM pairs WHERE own < theirs
