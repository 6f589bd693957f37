-- The tag of the latest inspection's month, and whether it is new.
SELECT *, coalesce(tag_name NOT IN (SELECT t.tag_name FROM release_tags t), false)
              AND tag_name IS NOT NULL AS is_new
FROM (
    SELECT max(inspection_date) AS max_inspection_date,
           'inspections_up_to_' || lower(monthname(max_inspection_date)) || '_'
               || year(max_inspection_date) AS tag_name
    FROM winning_versions
)
