-- Every reason to doubt each loaded monthly row.
WITH judged AS (
    SELECT sheet_id, row_no, m.urn, inspection_id IS NOT NULL AS listed, [
        if(coalesce(len(cells), 0) != coalesce(len(headers), 0), 'ragged', NULL),
        if(m.urn IS NULL, 'no_urn', NULL),
        if(NOT listed, 'no_inspection_id', NULL),
        if(listed AND inspection_date IS NULL, 'no_inspection_date', NULL),
        if(listed AND publication_date < inspection_date, 'published_too_early', NULL),
        if(listed AND coalesce(overall_effectiveness, 0) NOT IN (1, 2, 3, 4), 'bad_grade', NULL)
    ] AS reasons
    FROM monthly_extract_load m
    JOIN (SELECT DISTINCT * FROM monthly_rows) USING (sheet_id, row_no)
    JOIN data_tabs USING (sheet_id)
)
SELECT * FROM (SELECT sheet_id, row_no, unnest(reasons) AS reason, urn FROM judged)
WHERE reason IS NOT NULL
