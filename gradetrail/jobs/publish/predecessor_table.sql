-- Each school with each earlier school of its chain.
SELECT later AS urn, earlier AS link_urn, (1 + ceil(log2(hops)))::INT AS level, hops
FROM admitted_routes
WHERE earlier NOT IN (SELECT urn FROM lineage_cycles)
