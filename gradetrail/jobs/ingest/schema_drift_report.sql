-- The columns that each data tab has in excess or lacks.
SELECT sheet_id, treatment AS finding, column_name, file_name
FROM sheet_column_map JOIN data_tabs USING (sheet_id)
WHERE treatment IN ('unknown', 'shadowed')
UNION
SELECT sheet_id, if(is_required, 'missing', 'imputed'), canonical_name, file_name
FROM tab_columns
WHERE "position" IS NULL
