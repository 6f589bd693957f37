-- Every distinct version that the monthly extracts list.
SELECT DISTINCT * EXCLUDE (sheet_id, row_no) FROM repaired_rows
