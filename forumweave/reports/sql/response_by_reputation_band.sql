WITH answers AS (
    SELECT a.archive_version, u.id AS user_id, a.score, a.id = q.accepted_answer_id AS accepted,
           list_max(list_filter([0] || [(10 ** n)::INTEGER FOR n IN range(10)],
                                lambda band: band <= greatest(u.reputation, 0))) AS band,
           greatest(epoch_us(a.creation_date) - epoch_us(q.creation_date), 0) / 3.6e9 AS hours
    FROM forum_posts a
    JOIN forum_posts q ON q.id = a.parent_id AND q.post_type_id = 1
    JOIN forum_users u ON u.id = a.owner_user_id
    WHERE a.post_type_id = 2
)
SELECT archive_version, band, count(*) AS answers, count(DISTINCT user_id) AS responders,
       count(*) FILTER (accepted) / count(*) AS accepted_share, avg(score) AS avg_score,
       median(hours) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM answers
GROUP BY ALL
