-- uses: question_tags
SELECT question_id, tag, position::INTEGER AS position,
       (SELECT min(id) FROM forum_tags WHERE tag_name = tag) AS tag_id
FROM question_tags
