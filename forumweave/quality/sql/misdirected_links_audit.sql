SELECT p.id AS post_id, 'parent_id' AS column_name, t.id AS referenced_id,
       if(t.archive_version <> p.archive_version, 'other_archive', 'not_a_question') AS problem
FROM forum_posts p JOIN forum_posts t ON t.id = p.parent_id
WHERE t.archive_version <> p.archive_version OR t.post_type_id <> 1
UNION ALL
SELECT p.id, 'accepted_answer_id', t.id,
       CASE WHEN t.archive_version <> p.archive_version THEN 'other_archive'
            WHEN t.post_type_id <> 2 THEN 'not_an_answer' ELSE 'other_question' END
FROM forum_posts p JOIN forum_posts t ON t.id = p.accepted_answer_id
WHERE t.archive_version <> p.archive_version OR t.post_type_id <> 2
   OR t.parent_id IS DISTINCT FROM p.id
