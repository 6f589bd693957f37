-- Each school with the furthest school that admitted links lead to.
SELECT urn, coalesce(arg_max(later, hops), urn) AS current_urn,
       coalesce(max(hops), 0) AS number_of_links
FROM register_load LEFT JOIN admitted_routes ON earlier = urn
WHERE establishment_status != 'Proposed to open' AND urn NOT IN (SELECT urn FROM lineage_cycles)
GROUP BY urn
