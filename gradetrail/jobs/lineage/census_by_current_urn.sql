-- Census returns summed under each school's current number.
SELECT *, pupils - lag(pupils) OVER (PARTITION BY current_urn ORDER BY census_date) AS pupil_change
FROM (
    SELECT coalesce(current_urn, urn) AS current_urn, census_date, count(*) AS return_count,
           count(DISTINCT urn)::INT AS source_urns, sum(pupils)::BIGINT AS pupils
    FROM census_returns LEFT JOIN current_urn_map USING (urn)
    WHERE urn IS NOT NULL AND census_date IS NOT NULL
    GROUP BY 1, 2
)
