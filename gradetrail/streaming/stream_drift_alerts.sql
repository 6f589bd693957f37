-- The headers of data tabs that need a rule and have none.
SELECT column_name, count(DISTINCT sheet_id) AS sheet_count,
       first(sheet_id ORDER BY landed_at, sheet_id) AS first_sheet_id,
       first(file_name ORDER BY landed_at, sheet_id) AS first_file_name,
       min(landed_at) AS first_landed_at
FROM header_normalisation
JOIN data_tabs USING (sheet_id)
ANTI JOIN column_rules USING (column_name)
WHERE NOT regexp_matches(column_name, 'previous|short|section_8')
GROUP BY column_name
