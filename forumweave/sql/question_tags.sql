-- One row per question and distinct, non-blank tag, numbered by first appearance.
SELECT question_id, tag, row_number()
       OVER (PARTITION BY question_id ORDER BY min(place)) AS position
FROM (SELECT id AS question_id, unnest(string_split(tags, '|')) AS tag,
             generate_subscripts(string_split(tags, '|'), 1) AS place
      FROM forum_posts WHERE post_type_id = 1)
WHERE replace(tag, ' ', '') <> ''
GROUP BY question_id, tag
