-- Inspections of schools that are not registered or were not operating.
SELECT inspection_id, v.urn, inspection_date, r.open_date, r.close_date,
       CASE WHEN r.urn IS NULL THEN 'not_registered'
            WHEN inspection_date < r.open_date THEN 'before_opening'
            WHEN inspection_date > r.close_date THEN 'after_closing' END AS problem
FROM credited_versions v LEFT JOIN register_load r ON r.urn = v.urn
WHERE is_own AND problem IS NOT NULL
