-- The typed register as it was cut.
SELECT * EXCLUDE (update_id, change_type, changed_at) FROM register_entries WHERE update_id IS NULL
