-- The posts of a migrated dump, standing in for the stored table of this name.
-- uses: load_posts, finalize_warehouse
SELECT p.* REPLACE (f.parent_id AS parent_id, f.accepted_answer_id AS accepted_answer_id)
FROM load_posts p JOIN finalize_warehouse f USING (id)
