-- Moves between consecutive grades per school year.
WITH moves AS (
    SELECT year(inspection_date - INTERVAL 8 MONTH)::INT AS school_year, previous_grade, grade,
           count(*) AS inspections, median(days_since_previous::DOUBLE) AS median_gap_days
    FROM inspection_sequence
    WHERE previous_grade IS NOT NULL
    GROUP BY ALL
)
SELECT school_year, previous_grade, grade, inspections,
       inspections / sum(inspections) OVER (PARTITION BY school_year, previous_grade) AS share,
       median_gap_days
FROM moves
