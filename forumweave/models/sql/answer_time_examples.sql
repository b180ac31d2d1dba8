-- The target and the terms of the answer-time regression.
-- uses: accepted_answers, question_tags
SELECT ln(1 + hours) AS log_hours, ln(1.0 + greatest(reputation, 0)) AS log_reputation,
       (SELECT count(*) FROM question_tags t WHERE t.question_id = a.question_id) AS tag_count,
       ln(1 + coalesce(length(body), 0)) AS log_body_length
FROM accepted_answers a
