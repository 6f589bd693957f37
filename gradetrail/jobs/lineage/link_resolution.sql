-- Successor lines paired with the predecessor lines that name their school; the first per pair.
WITH pairings AS (
    SELECT coalesce(s.urn, p.link_urn) AS urn, coalesce(s.link_urn, p.urn) AS link_urn,
           s.link_type AS successor_link_type, p.link_type AS predecessor_link_type,
           s.line_no AS successor_line, p.line_no AS predecessor_line
    FROM (FROM link_load WHERE contains(link_type, 'Succ')) s
    FULL JOIN (FROM link_load WHERE contains(link_type, 'Pred')) p ON p.link_urn = s.urn
)
SELECT urn, link_urn, successor_link_type, predecessor_link_type
FROM pairings
WHERE urn IS NOT NULL AND link_urn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY urn, link_urn ORDER BY successor_line, predecessor_line) = 1
