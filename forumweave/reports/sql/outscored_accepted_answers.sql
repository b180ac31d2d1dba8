SELECT q.id AS question_id, a.id AS accepted_answer_id, a.score AS accepted_score,
       b.id AS best_answer_id, b.score AS best_score,
       count(*) OVER (PARTITION BY q.id) AS better_answers,
       b.creation_date > a.creation_date AS best_came_later
FROM forum_posts q
JOIN forum_posts a ON a.id = q.accepted_answer_id AND a.parent_id = q.id AND a.post_type_id = 2
JOIN forum_posts b ON b.parent_id = q.id AND b.post_type_id = 2 AND b.score > a.score
WHERE q.post_type_id = 1
QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY b.score DESC, b.creation_date, b.id) = 1
