WITH threads AS (
    SELECT q.archive_version, date_trunc('month', v.creation_date)::DATE AS month,
           q.id AS question_id, q.title, q.view_count,
           count(*) AS up_votes, count(*) FILTER (p.id = q.id) AS question_votes
    FROM forum_votes v
    JOIN forum_posts p ON p.id = v.post_id AND p.post_type_id IN (1, 2)
    JOIN forum_posts q ON q.id = if(p.post_type_id = 1, p.id, p.parent_id) AND q.post_type_id = 1
    WHERE v.vote_type_id = 2 AND v.creation_date IS NOT NULL
    GROUP BY ALL
)
SELECT archive_version, month,
       (row_number() OVER (PARTITION BY archive_version, month
                           ORDER BY up_votes DESC, question_id))::INTEGER AS rank,
       question_id, title, view_count, up_votes, question_votes
FROM threads QUALIFY rank <= 10
