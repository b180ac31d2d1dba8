-- uses: question_tags
SELECT creation_date::DATE - days_back::INTEGER AS period_start, tag, count(*) AS questions,
       sum(score)::BIGINT AS total_score
FROM (SELECT *, unnest(range(7)) AS days_back FROM forum_posts
    JOIN question_tags ON question_id = id)
GROUP BY ALL
