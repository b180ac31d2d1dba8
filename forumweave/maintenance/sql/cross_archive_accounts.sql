SELECT account_id, count(*) AS profiles, count(DISTINCT archive_version) AS archives,
       sum(reputation)::BIGINT AS total_reputation, min(creation_date) AS first_seen,
       max(last_access_date) AS last_seen, first(id ORDER BY reputation DESC, id) AS main_user_id,
       first(display_name ORDER BY reputation DESC, id) AS display_name
FROM (SELECT DISTINCT ON (archive_version, original_id) * FROM forum_users ORDER BY id)
WHERE account_id IS NOT NULL
GROUP BY account_id
