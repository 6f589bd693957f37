-- The own, inherited and leftover rows of the history.
WITH by_lineage AS (
    SELECT 'own' AS kind, 0 AS hops, * FROM credited_versions WHERE is_own
    UNION ALL
    SELECT 'inherited', p.hops, v.* REPLACE (p.urn AS urn)
    FROM credited_versions v JOIN predecessor_table p ON p.link_urn = v.urn
    WHERE is_own
)
SELECT * FROM by_lineage
UNION ALL
SELECT 'leftover', NULL, * FROM credited_versions ANTI JOIN by_lineage USING (urn, inspection_id)
