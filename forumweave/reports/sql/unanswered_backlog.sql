-- uses: first_answers
WITH stays AS (
    SELECT archive_version, creation_date::DATE AS came,
           CASE WHEN coalesce(first_answer_at, closed_date) IS NOT NULL
                THEN greatest(least(first_answer_at, closed_date), creation_date)::DATE END AS went
    FROM first_answers
)
SELECT archive_version, day, count(*) FILTER (came = day) AS entered,
       count(*) FILTER (went = day) AS departed,
       count(*) FILTER (came <= day AND coalesce(went > day, true)) AS backlog
FROM (SELECT DISTINCT archive_version, unnest([came, went]) AS day FROM stays)
JOIN stays USING (archive_version)
WHERE day IS NOT NULL
GROUP BY archive_version, day
