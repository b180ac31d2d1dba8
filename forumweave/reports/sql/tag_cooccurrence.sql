-- uses: question_tags
WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM question_tags)
SELECT a.tag AS tag1, b.tag AS tag2, count(*) AS questions,
       a.n AS tag1_questions, b.n AS tag2_questions,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT question_id) FROM uses) / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.question_id = b.question_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
