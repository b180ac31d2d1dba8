-- uses: question_tags
SELECT n.tag, min(id) AS tag_id, count(id) AS catalog_rows, sum(t.count)::BIGINT AS reported_count,
       bool_or(is_required) IS TRUE AS is_required,
       bool_or(is_moderator_only) IS TRUE AS is_moderator_only,
       (SELECT count(*) FROM question_tags q WHERE q.tag = n.tag) AS questions
FROM (SELECT tag FROM question_tags UNION SELECT tag_name FROM forum_tags
    WHERE tag_name IS NOT NULL) n
LEFT JOIN forum_tags t ON tag_name = n.tag
GROUP BY n.tag
