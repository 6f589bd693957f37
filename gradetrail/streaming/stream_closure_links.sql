-- Each reported closure with the successor lines that are dated within 90 days of it.
SELECT update_id, line_no, c.urn, close_date, link_urn,
       (link_established_date - close_date)::INT AS gap_days
FROM register_entries c
LEFT JOIN link_load l ON l.urn = c.urn AND link_urn IS NOT NULL AND contains(link_type, 'Succ')
    AND abs(link_established_date - close_date) <= 90
WHERE change_type != 'delete' AND establishment_status = 'Closed' AND close_date IS NOT NULL
