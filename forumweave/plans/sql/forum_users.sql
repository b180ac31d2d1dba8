-- The users of a migrated dump, standing in for the stored table of this name.
-- uses: load_users
SELECT * FROM load_users
