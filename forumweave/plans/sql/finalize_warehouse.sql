-- uses: load_posts
SELECT p.id, coalesce(q.id, p.parent_id) AS parent_id,
       CASE WHEN p.parent_id IS NULL THEN 'none' WHEN q.id IS NOT NULL THEN 'resolved'
            WHEN p.parent_id IN (SELECT id FROM load_posts) THEN 'misdirected'
            ELSE 'dangling' END AS parent_status,
       coalesce(a.id, p.accepted_answer_id) AS accepted_answer_id,
       CASE WHEN p.accepted_answer_id IS NULL THEN 'none' WHEN a.id IS NOT NULL THEN 'resolved'
            WHEN p.accepted_answer_id IN (SELECT id FROM load_posts) THEN 'misdirected'
            ELSE 'dangling' END AS accepted_status
FROM load_posts p
LEFT JOIN load_posts q ON q.archive_version = p.archive_version AND q.original_id = p.parent_id
LEFT JOIN load_posts a
    ON a.archive_version = p.archive_version AND a.original_id = p.accepted_answer_id
