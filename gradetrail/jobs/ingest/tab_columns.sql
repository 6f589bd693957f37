-- Every canonical column of every data tab, with its position if the tab has it.
WITH wanted AS (
    SELECT sheet_id, file_name, period_end,
           unnest((SELECT list(canonical_name) FROM canonical_columns)) AS canonical_name
    FROM data_tabs
)
SELECT wanted.*, kind, is_required, if_absent, "position"
FROM wanted
JOIN canonical_columns USING (canonical_name)
LEFT JOIN (FROM sheet_column_map WHERE treatment = 'mapped') USING (sheet_id, canonical_name)
