-- Each question with the time of its earliest answer.
SELECT q.*, (SELECT min(a.creation_date) FROM forum_posts a
             WHERE a.post_type_id = 2 AND a.parent_id = q.id) AS first_answer_at
FROM forum_posts q WHERE q.post_type_id = 1
