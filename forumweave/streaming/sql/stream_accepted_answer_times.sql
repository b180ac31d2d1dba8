-- uses: accepted_answers
SELECT question_id, answer_id, hours AS hours_to_answer, responder_id, reputation
FROM accepted_answers
