-- Each question whose accepted post is an answer with a known owner.
SELECT q.id AS question_id, q.tags, q.body, q.owner_user_id AS asker_id,
       a.id AS answer_id, a.score, a.creation_date AS answered_at, a.body AS answer_body,
       u.id AS responder_id, u.display_name, u.reputation,
       greatest(epoch_us(a.creation_date) - epoch_us(q.creation_date), 0) / 3.6e9 AS hours
FROM forum_posts q
JOIN forum_posts a ON a.id = q.accepted_answer_id AND a.post_type_id = 2
JOIN forum_users u ON u.id = a.owner_user_id
WHERE q.post_type_id = 1
