-- uses: accepted_answers, question_tags
SELECT tag,
       (row_number() OVER (PARTITION BY tag ORDER BY score, answer_id, question_id))::INTEGER
           AS rank,
       question_id, answer_id, score, display_name AS author_name, reputation AS author_reputation
FROM accepted_answers JOIN question_tags USING (question_id)
QUALIFY rank <= 50
