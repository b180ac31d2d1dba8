-- uses: accepted_answers
WITH RECURSIVE edges AS (
    SELECT asker_id AS a, responder_id AS b FROM accepted_answers
    WHERE asker_id <> responder_id AND asker_id IN (SELECT id FROM forum_users)
),
nodes AS (
    SELECT id AS user_id, reputation, (SELECT count(*) FROM edges WHERE b = id) AS solved,
           (SELECT count(*) FROM edges WHERE a = id) AS asked, count(*) OVER () AS n
    FROM forum_users WHERE id IN (SELECT a FROM edges UNION SELECT b FROM edges)
),
ranks AS (
    SELECT *, 0 AS step, 1 / n AS expertise FROM nodes
    UNION ALL
    SELECT user_id, reputation, solved, asked, n, step + 1,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(asked = 0, expertise, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT b, sum(expertise / asked) AS inflow FROM ranks
        JOIN edges ON a = user_id GROUP BY b)
        ON b = user_id
    WHERE step < 20
)
SELECT user_id, reputation, solved, expertise FROM ranks WHERE step = 20
