-- uses: distinct_revisions
WITH lists AS (
    SELECT post_id, creation_date, id,
           list_distinct([t FOR t IN string_split(coalesce(text, ''), '|')
               IF replace(t, ' ', '') <> ''])
               AS tags
    FROM distinct_revisions WHERE field = 'tags'
),
steps AS (
    SELECT *, lag(tags) OVER (PARTITION BY post_id ORDER BY creation_date, id) AS earlier FROM lists
)
SELECT removed_tag, added_tag, count(*) AS replacements, count(DISTINCT post_id) AS posts,
       max(creation_date) AS last_seen
FROM steps, unnest(earlier) r(removed_tag), unnest(tags) a(added_tag)
WHERE NOT list_contains(tags, removed_tag) AND NOT list_contains(earlier, added_tag)
GROUP BY ALL
