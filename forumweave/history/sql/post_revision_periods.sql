-- uses: distinct_revisions
SELECT id AS history_id, post_id, field, (row_number() OVER in_order)::INTEGER AS version,
       creation_date AS valid_from, lead(creation_date) OVER in_order AS valid_to, user_id, text
FROM distinct_revisions
WINDOW in_order AS (PARTITION BY post_id, field ORDER BY creation_date, id)
