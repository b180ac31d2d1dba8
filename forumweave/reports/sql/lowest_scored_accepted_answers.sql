-- uses: accepted_answers
SELECT answer_id, score, display_name AS author_name, reputation AS author_reputation,
       answered_at AS answer_date, question_id,
       if(length(answer_body) > 100, answer_body[:100] || '...', answer_body) AS answer_preview
FROM accepted_answers
WHERE contains(tags, '|postgresql|')
ORDER BY score, answer_id, question_id LIMIT 50
