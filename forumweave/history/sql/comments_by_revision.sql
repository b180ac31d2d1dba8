SELECT c.id AS comment_id, c.post_id,
       last(h.id ORDER BY h.creation_date, h.id) FILTER (h.creation_date <= c.creation_date)
           AS seen_revision_id,
       first(h.id ORDER BY h.creation_date, h.id) FILTER (h.creation_date > c.creation_date)
           AS next_revision_id,
       min(epoch_us(h.creation_date) - epoch_us(c.creation_date))
           FILTER (h.creation_date > c.creation_date) / 3.6e9 AS hours_to_next_revision
FROM forum_comments c
LEFT JOIN forum_post_history h ON h.post_id = c.post_id AND h.post_history_type_id IN (2, 5, 8)
GROUP BY c.id, c.post_id
