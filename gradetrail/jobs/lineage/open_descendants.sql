-- The open schools that candidate links lead to from each closed school, breadth first.
WITH RECURSIVE reached(urn, open_urn, hops) USING KEY (urn, open_urn) AS (
    SELECT urn, urn, 0 FROM register_load WHERE establishment_status = 'Closed'
    UNION ALL
    SELECT DISTINCT r.urn, l.link_urn, r.hops + 1
    FROM reached r
    JOIN link_resolution l ON l.urn = r.open_urn
    ANTI JOIN recurring.reached seen ON seen.urn = r.urn AND seen.open_urn = l.link_urn
)
SELECT *
FROM reached
WHERE open_urn IN (SELECT urn FROM register_load WHERE starts_with(establishment_status, 'Open'))
