-- uses: first_answers
WITH waits AS (
    SELECT archive_version,
           greatest(epoch_us(coalesce(first_answer_at,
               (SELECT max(creation_date) FROM forum_posts)))
                    - epoch_us(creation_date), 0) // 3600000000 AS hours,
           first_answer_at
    FROM first_answers
),
steps AS (
    SELECT archive_version, hours,
           (sum(count(*)) OVER (PARTITION BY archive_version ORDER BY hours DESC))::BIGINT
               AS at_risk,
           count(first_answer_at) AS answered, count(*) - count(first_answer_at) AS censored
    FROM waits GROUP BY archive_version, hours
)
SELECT *, product(1 - answered / at_risk)
       OVER (PARTITION BY archive_version ORDER BY hours) AS survival
FROM steps
