WITH cells AS (
    SELECT 'users' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_users) USING (column_name)
    UNION ALL
    SELECT 'badges' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_badges)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_badges) USING (column_name)
    UNION ALL
    SELECT 'posts' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_posts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_posts) USING (column_name)
    UNION ALL
    SELECT 'tags' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_tags)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_tags) USING (column_name)
    UNION ALL
    SELECT 'post_links' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_post_links)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_post_links) USING (column_name)
    UNION ALL
    SELECT 'post_history' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_post_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_post_history) USING (column_name)
    UNION ALL
    SELECT 'comments' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_comments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_comments) USING (column_name)
    UNION ALL
    SELECT 'votes' AS table_name, * FROM
        (SELECT COLUMNS(*)::VARCHAR FROM forum_votes)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        JOIN (DESCRIBE forum_votes) USING (column_name)
),
measured AS (
    SELECT table_name, column_name, cell,
           CASE WHEN column_type = 'VARCHAR' THEN length(cell)
                WHEN column_type LIKE '%INT%' THEN try_cast(cell AS BIGINT) END AS number,
           CASE WHEN column_type = 'TIMESTAMP' THEN try_cast(cell AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS nulls,
       count(DISTINCT cell) AS distinct_values, min(number) AS min_value, max(number) AS max_value,
       min(moment) AS earliest, max(moment) AS latest
FROM measured
GROUP BY ALL
