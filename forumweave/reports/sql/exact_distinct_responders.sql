-- uses: question_tags
WITH answers AS (
    SELECT tag, year(creation_date)::INTEGER AS year, owner_user_id
    FROM forum_posts JOIN question_tags ON question_id = parent_id
    WHERE post_type_id = 2 AND owner_user_id IS NOT NULL
)
SELECT tag, year, count(*) AS answers, count(DISTINCT owner_user_id) AS responders,
       (SELECT count(DISTINCT e.owner_user_id) FROM answers e
           WHERE e.tag = a.tag AND e.year <= a.year)
           AS responders_to_date
FROM answers a
GROUP BY tag, year
