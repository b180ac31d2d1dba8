-- uses: sound_links
WITH RECURSIVE edges AS (SELECT DISTINCT post_id AS a, related_post_id AS b FROM sound_links),
nodes AS (
    SELECT post_id, (SELECT count(*) FROM edges WHERE b = post_id) AS in_links,
           (SELECT count(*) FROM edges WHERE a = post_id) AS out_links, count(*) OVER () AS n
    FROM (SELECT a AS post_id FROM edges UNION SELECT b FROM edges)
),
ranks AS (
    SELECT *, 0 AS step, 1 / n AS rank FROM nodes
    UNION ALL
    SELECT post_id, in_links, out_links, n, step + 1,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_links = 0, rank, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT b, sum(rank / out_links) AS inflow FROM ranks
        JOIN edges ON a = post_id GROUP BY b)
        ON b = post_id
    WHERE step < 20
)
SELECT post_id, in_links, out_links, rank FROM ranks WHERE step = 20
