-- uses: sound_links
WITH RECURSIVE originals AS (
    SELECT DISTINCT ON (post_id) post_id, related_post_id AS next_id
    FROM sound_links WHERE link_type_id = 3 ORDER BY creation_date DESC, id DESC
),
ending AS (
    SELECT post_id, next_id AS canonical_id, 1 AS hops
    FROM originals WHERE next_id NOT IN (SELECT post_id FROM originals)
    UNION ALL
    SELECT o.post_id, canonical_id, hops + 1 FROM ending e JOIN originals o ON o.next_id = e.post_id
)
SELECT post_id, next_id, canonical_id, hops, hops IS NULL AS circular
FROM originals LEFT JOIN ending USING (post_id)
