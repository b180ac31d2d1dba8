-- uses: question_tags
WITH records AS (
    SELECT tag, u.id AS user_id, u.display_name, count(*) AS answers,
           count(*) FILTER (a.id = q.accepted_answer_id) AS accepted,
           sum(a.score)::BIGINT AS total_score
    FROM question_tags
    JOIN forum_posts q ON q.id = question_id
    JOIN forum_posts a ON a.parent_id = q.id AND a.post_type_id = 2
    JOIN forum_users u ON u.id = a.owner_user_id
    GROUP BY ALL
)
SELECT tag,
       (row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, answers DESC,
           user_id))::INTEGER
           AS rank,
       user_id, display_name, answers, accepted, total_score,
       answers / sum(answers) OVER (PARTITION BY tag) AS answer_share
FROM records QUALIFY rank <= 5
