-- Each school's entry after its latest update, unless that deleted it.
SELECT * EXCLUDE (change_type, changed_at) RENAME (update_id AS last_update_id)
FROM register_entries
QUALIFY row_number() OVER (PARTITION BY urn ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND change_type IS DISTINCT FROM 'delete'
