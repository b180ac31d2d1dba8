-- A question has one row in "pieces" per piece of its tag list, which gives it its weight.
-- uses: accepted_answers
WITH pieces AS (
    SELECT id, tags, unnest(string_split(trim(tags, '|'), '|')) AS piece
    FROM forum_posts
    WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL AND contains(tags, '|postgresql|')
),
companions AS (
    SELECT piece AS tag2 FROM pieces
    WHERE NOT regexp_full_match(piece, 'postgresql| {0,2}')
    GROUP BY piece ORDER BY count(*) DESC, piece LIMIT 50
)
SELECT 'postgresql' AS tag1, tag2, count(*) AS question_count,
       round(avg(hours)::DECIMAL(38, 10), 2)::DOUBLE AS avg_hours_to_answer,
       round(median(hours)::DECIMAL(38, 10), 2)::DOUBLE AS median_hours_to_answer,
       round(avg(reputation)::DECIMAL(38, 10), 2)::DOUBLE AS avg_responder_reputation,
       round(median(reputation)::DECIMAL(38, 10), 2)::DOUBLE AS median_responder_reputation,
       CASE WHEN min(hours) < max(hours) AND min(reputation) < max(reputation)
            THEN round(corr(hours, reputation)::DECIMAL(38, 10), 4)::DOUBLE
       END AS time_reputation_correlation
FROM companions
JOIN pieces p ON contains(p.tags, '|' || tag2 || '|')
JOIN accepted_answers ON question_id = p.id
GROUP BY tag2 HAVING count(*) >= 5
ORDER BY question_count DESC, avg(hours), tag2
