WITH holders AS (
    SELECT u.archive_version, name, class, tag_based, user_id, count(*) AS awards,
           min(date) AS first_award,
           greatest(epoch_us(min(date)) - epoch_us(any_value(u.creation_date)), 0) / 8.64e10 AS days
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM forum_badges) JOIN forum_users u ON u.id = user_id
    GROUP BY ALL
)
SELECT archive_version, name, class, tag_based, sum(awards)::BIGINT AS awards, count(*) AS holders,
       count(*) / (SELECT count(*) FROM forum_users u WHERE u.archive_version = h.archive_version)
           AS holder_share,
       first(user_id ORDER BY first_award, user_id) AS first_holder_id,
       median(days) AS median_days_to_earn
FROM holders h
GROUP BY archive_version, name, class, tag_based
