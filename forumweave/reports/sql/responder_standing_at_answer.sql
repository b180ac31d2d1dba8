SELECT a.id AS answer_id, a.owner_user_id AS user_id,
       (SELECT count(*) FROM forum_posts e
        WHERE e.post_type_id = 2 AND e.owner_user_id = a.owner_user_id
          AND e.creation_date < a.creation_date) AS prior_answers,
       count(*) FILTER (vote_type_id = 2) AS prior_up_votes,
       count(*) FILTER (vote_type_id = 3) AS prior_down_votes,
       count(*) FILTER (vote_type_id = 1) AS prior_accepts
FROM forum_posts a
LEFT JOIN (SELECT p.owner_user_id, v.vote_type_id, v.creation_date::DATE AS day
           FROM forum_votes v JOIN forum_posts p ON p.id = v.post_id) v
    ON v.owner_user_id = a.owner_user_id AND v.day < a.creation_date::DATE
WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL
GROUP BY a.id, a.owner_user_id, a.creation_date
