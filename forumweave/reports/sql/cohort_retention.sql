-- uses: user_actions
WITH members AS (
    SELECT id, archive_version, date_trunc('month', creation_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY archive_version, cohort_month) AS cohort_size
    FROM forum_users
)
SELECT archive_version, cohort_month,
       datediff('month', cohort_month, creation_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT id) AS active_users, count(DISTINCT id) / cohort_size AS retention
FROM members JOIN user_actions ON user_id = id
WHERE kind <> 'edit' AND creation_date >= cohort_month
GROUP BY archive_version, cohort_month, months_since, cohort_size
