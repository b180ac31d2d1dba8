-- uses: reference_columns
SELECT table_name, column_name, referenced_id,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total,
       count(*) AS estimated_rows
FROM reference_columns
WHERE referenced_id IS NOT NULL
  AND (table_name IN ('votes', 'comments', 'post_history') OR column_name = 'owner_user_id')
GROUP BY table_name, column_name, referenced_id
QUALIFY estimated_rows * 100 >= total
