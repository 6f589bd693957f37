-- What each publication listed against what the history had in force then.
WITH compared AS (
    SELECT period_end,
           CASE WHEN p.urn IS NULL THEN 'none'
                WHEN p.inspection_id = r.inspection_id THEN 'inspection'
                WHEN p.overall_effectiveness = r.overall_effectiveness THEN 'grade' END AS shared
    FROM repaired_rows r
    JOIN data_tabs USING (sheet_id)
    ASOF LEFT JOIN rating_intervals p ON p.urn = r.urn AND period_end >= valid_from
    WHERE r.urn IS NOT NULL
)
SELECT period_end, count(*) AS listed_rows, count(*) FILTER (shared = 'none') AS no_rating,
       count(*) FILTER (shared = 'inspection') AS same_inspection,
       count(*) FILTER (shared = 'grade') AS same_grade,
       count(*) FILTER (shared IS NULL) AS different
FROM compared
GROUP BY period_end
