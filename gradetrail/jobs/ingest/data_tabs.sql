-- The tabs that hold school-level data.
SELECT *
FROM workbook_sheets
WHERE sheet_name IN ('School level data', 'Most recent inspections', 'Latest Inspections',
                     'Most recent Inspections', 'Latest inspections')
