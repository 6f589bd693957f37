-- The schools that candidate links connect, in either direction and over any distance.
WITH RECURSIVE neighbours AS (
    SELECT urn AS a, link_urn AS b FROM link_resolution
    UNION
    SELECT link_urn, urn FROM link_resolution
), related AS (
    SELECT urn, urn AS relative FROM (SELECT urn FROM register_load UNION SELECT a FROM neighbours)
    UNION
    SELECT urn, b FROM related JOIN neighbours ON a = relative
)
SELECT related.urn, min(relative) AS family_id, count(*) AS family_size,
       count(*) FILTER (starts_with(establishment_status, 'Open')) AS open_schools
FROM related LEFT JOIN register_load r ON r.urn = relative
GROUP BY related.urn
