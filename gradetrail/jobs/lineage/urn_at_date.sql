-- The school of each return's chain that was operating on its day.
WITH fitting AS (
    SELECT return_id, first(m.urn ORDER BY m.urn != c.urn, m.number_of_links) AS urn_then
    FROM census_returns c
    JOIN current_urn_map own ON own.urn = c.urn
    JOIN current_urn_map m ON m.current_urn = own.current_urn
    JOIN register_load r ON r.urn = m.urn
    WHERE census_date BETWEEN coalesce(open_date, census_date) AND coalesce(close_date, census_date)
    GROUP BY return_id
)
SELECT return_id, urn, census_date, urn_then, coalesce(urn_then != urn, false) AS moved
FROM census_returns LEFT JOIN fitting USING (return_id)
