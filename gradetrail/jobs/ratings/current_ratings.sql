-- Each open school's first and second history rows.
SELECT r.urn, region_name, la_name, phase_of_education, newest.inspection_id,
       newest.inspection_date, newest.overall_effectiveness,
       earlier.overall_effectiveness AS previous_grade,
       coalesce(newest.inspection_urn != r.urn, false) AS from_other_school
FROM register_load r
LEFT JOIN inspection_history newest ON newest.urn = r.urn AND newest.history_order = 1
LEFT JOIN inspection_history earlier ON earlier.urn = r.urn AND earlier.history_order = 2
WHERE starts_with(establishment_status, 'Open')
