-- Each solved question once for every two of its tags.
-- uses: accepted_answers, question_tags
SELECT a.tag AS tag1, b.tag AS tag2, hours, responder_id, reputation
FROM accepted_answers
JOIN question_tags a USING (question_id)
JOIN question_tags b USING (question_id)
WHERE a.tag < b.tag
