-- The grades on each measure per school year.
WITH judgements AS (
    UNPIVOT (FROM credited_versions WHERE is_own AND inspection_date IS NOT NULL)
    ON COLUMNS('^(x16|early|outcomes|quality|personal|effectiveness|behaviour)')
    INTO NAME measure VALUE grade
)
SELECT year(inspection_date - INTERVAL 8 MONTH)::INT AS school_year, measure,
       count(*) FILTER (grade = 1) AS grade_1, count(*) FILTER (grade = 2) AS grade_2,
       count(*) FILTER (grade = 3) AS grade_3, count(*) FILTER (grade = 4) AS grade_4,
       count(*) FILTER (grade = overall_effectiveness)
           / nullif(count(*) FILTER (overall_effectiveness IN (1, 2, 3, 4)), 0) AS agreement
FROM judgements
WHERE grade IN (1, 2, 3, 4)
GROUP BY 1, 2
