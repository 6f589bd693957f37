-- The Kaplan-Meier curve of the wait for the next inspection, by grade.
WITH waits AS (
    SELECT grade, days_to_next IS NOT NULL AS ended,
           coalesce(days_to_next, greatest(0,
               least(close_date, max(inspection_date) OVER ()) - inspection_date)) AS days
    FROM inspection_sequence LEFT JOIN register_load USING (urn)
), factors AS (
    SELECT t.grade, t.days, 1 - count(*) FILTER (w.ended AND w.days = t.days) / count(*) AS factor
    FROM (SELECT DISTINCT grade, days FROM waits WHERE ended) t
    JOIN waits w ON w.grade = t.grade AND w.days >= t.days
    GROUP BY ALL
), horizons AS (
    SELECT DISTINCT grade, unnest(range(365, 3651, 365))::INT AS horizon_days FROM waits
)
SELECT grade, horizon_days, count(*) FILTER (days >= horizon_days) AS at_risk,
       count(*) FILTER (ended AND days <= horizon_days) AS events,
       (SELECT coalesce(product(factor), 1) FROM factors f
        WHERE f.grade = horizons.grade AND f.days <= horizon_days) AS still_waiting
FROM horizons JOIN waits USING (grade)
GROUP BY grade, horizon_days
