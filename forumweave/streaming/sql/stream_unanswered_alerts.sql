-- uses: first_answers
SELECT id AS question_id, creation_date + INTERVAL 24 HOUR AS deadline, first_answer_at
FROM first_answers
WHERE deadline < (SELECT max(creation_date) FROM forum_posts)
  AND (first_answer_at IS NULL OR first_answer_at > deadline)
