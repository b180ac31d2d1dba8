-- uses: question_tags
WITH questions AS (
    SELECT id, date_trunc('month', creation_date)::DATE AS month FROM forum_posts
    WHERE post_type_id = 1
),
counts AS (
    SELECT tag, month, count(*) AS n FROM questions
    JOIN question_tags ON question_id = id GROUP BY ALL
)
SELECT c.tag, c.month, c.n AS questions,
       c.n / (SELECT count(*) FROM questions q WHERE q.month = c.month) AS share,
       sum(if(datediff('month', e.month, c.month) = 1, e.n, 0))::BIGINT AS previous_month,
       sum(if(datediff('month', e.month, c.month) <= 2, e.n, 0)) / 3 AS avg_3_months,
       sum(e.n)::BIGINT AS to_date
FROM counts c JOIN counts e ON e.tag = c.tag AND e.month <= c.month
GROUP BY c.tag, c.month, c.n
