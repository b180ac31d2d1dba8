-- uses: question_tags
WITH posts AS (
    SELECT *, (SELECT count(*) FROM forum_comments c WHERE c.post_id = p.id) AS comments
    FROM forum_posts p
)
SELECT q.id AS question_id, q.title, coalesce(u.display_name, q.owner_display_name) AS asker_name,
       coalesce((SELECT list(tag ORDER BY position) FROM question_tags t
           WHERE t.question_id = q.id), [])
           AS tag_list,
       q.comments,
       coalesce((SELECT list({'answer_id': id, 'score': score, 'accepted': accepted,
           'comments': comments}
                             ORDER BY accepted DESC, score DESC, id)
                 FROM (SELECT *, a.id IS NOT DISTINCT FROM q.accepted_answer_id AS accepted
                       FROM posts a WHERE a.parent_id = q.id AND a.post_type_id = 2)), [])
                           AS answers
FROM posts q LEFT JOIN forum_users u ON u.id = q.owner_user_id
WHERE q.post_type_id = 1
