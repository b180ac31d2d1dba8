-- uses: first_answers, question_tags
SELECT tag, count(*) AS questions, count(first_answer_at) AS answered,
       count(a.id) AS accepted, count(q.closed_date) AS closed,
       count(DISTINCT q.owner_user_id) AS askers,
       coalesce(sum(q.view_count), 0)::BIGINT AS total_views, avg(q.score) AS avg_score,
       median(greatest(epoch_us(first_answer_at) - epoch_us(q.creation_date), 0) / 3.6e9)
           FILTER (first_answer_at IS NOT NULL) AS median_first_answer_hours
FROM first_answers q
JOIN question_tags ON question_id = q.id
LEFT JOIN forum_posts a ON a.id = q.accepted_answer_id AND a.post_type_id = 2
GROUP BY tag
