-- Runs of three or more weak grades.
WITH weak AS (
    SELECT *, seq_no - row_number() OVER (PARTITION BY urn ORDER BY seq_no) AS streak
    FROM inspection_sequence
    WHERE grade >= 3
)
SELECT urn, min(seq_no) AS first_seq_no, count(*)::INT AS inspections,
       count(*) FILTER (grade = 4)::INT AS grade_4_count,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       count(next_grade) < count(*) AS ongoing
FROM weak
GROUP BY urn, streak
HAVING count(*) >= 3
