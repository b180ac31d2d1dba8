-- uses: answered_tag_pairs
SELECT tag1, tag2, count(*) AS question_count, count(DISTINCT responder_id) AS unique_responders,
       avg(hours) AS avg_hours, median(hours) AS median_hours, stddev_pop(hours) AS stddev_hours,
       avg(reputation) AS avg_reputation, median(reputation) AS median_reputation,
       stddev_pop(reputation) AS stddev_reputation, covar_pop(hours, reputation) AS covariance,
       CASE WHEN count(DISTINCT hours) > 1 AND count(DISTINCT reputation) > 1
            THEN corr(hours, reputation) END AS correlation
FROM answered_tag_pairs
GROUP BY tag1, tag2 HAVING count(*) >= 5
