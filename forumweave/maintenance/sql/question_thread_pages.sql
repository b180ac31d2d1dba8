SELECT question_id, (place - 1) // 30 + 1 AS page, answers, list(id ORDER BY place) AS answer_ids
FROM (SELECT q.id AS question_id, a.id, count(*) OVER (PARTITION BY q.id) AS answers,
             row_number() OVER (PARTITION BY q.id ORDER BY
                 a.id IS DISTINCT FROM q.accepted_answer_id, a.score DESC, a.id) AS place
      FROM forum_posts q JOIN forum_posts a ON a.parent_id = q.id
      WHERE q.post_type_id = 1 AND a.post_type_id = 2)
GROUP BY ALL
