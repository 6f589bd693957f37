-- Who was inspected, for each canonical row.
SELECT urn, inspection_id, close_date, inspection_urn, is_own FROM credited_versions
