-- Each school's most recently published listing.
SELECT urn, inspection_id, publication_date, overall_effectiveness, sheet_id, row_no
FROM repaired_rows JOIN data_tabs USING (sheet_id)
WHERE urn IS NOT NULL AND publication_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY urn ORDER BY publication_date DESC, landed_at DESC, sheet_id DESC, row_no DESC) = 1
