-- uses: loaded_rows, load_votes
SELECT line_id, load_votes.* EXCLUDE (id)
FROM load_votes JOIN loaded_rows USING (id) WHERE table_name = 'votes'
