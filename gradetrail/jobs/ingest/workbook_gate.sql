-- A workbook passes with exactly one data tab and no unknown or missing column.
SELECT w.file_name,
       (SELECT count(*) FROM data_tabs t WHERE t.file_name = w.file_name)::INT AS data_sheets,
       coalesce(unknown_count, 0)::INT AS unknown_columns,
       coalesce(missing_count, 0)::INT AS missing_columns,
       coalesce(offenders, '') AS offending_columns,
       offenders IS NULL
           AND (SELECT count(*) FROM data_tabs t WHERE t.file_name = w.file_name) = 1 AS passed
FROM (SELECT DISTINCT file_name FROM workbook_sheets) w
LEFT JOIN (
    SELECT file_name, count(*) FILTER (finding = 'unknown') AS unknown_count,
           count(*) FILTER (finding = 'missing') AS missing_count,
           string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS offenders
    FROM schema_drift_report
    WHERE finding IN ('unknown', 'missing')
    GROUP BY file_name
) USING (file_name)
