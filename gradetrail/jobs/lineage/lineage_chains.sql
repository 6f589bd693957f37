-- Each whole chain of admitted links, first school to latest.
WITH earlier_schools AS (
    SELECT urn AS current_urn, link_urn AS urn, hops
    FROM predecessor_table
    WHERE predecessor_table.urn NOT IN (SELECT link_urn FROM predecessor_table)
), members AS (
    SELECT current_urn, urn, hops, open_date,
           hops > 0 AND establishment_name IS DISTINCT FROM
               lag(establishment_name) OVER (PARTITION BY current_urn ORDER BY hops) AS renamed
    FROM (FROM earlier_schools UNION SELECT current_urn, current_urn, 0 FROM earlier_schools)
    LEFT JOIN register_load USING (urn)
)
SELECT current_urn, arg_max(urn, hops) AS first_urn, count(*)::INT AS chain_length,
       list(urn ORDER BY hops DESC) AS urns, first(open_date ORDER BY hops DESC) AS first_open_date,
       count(*) FILTER (renamed)::INT AS name_changes
FROM members
GROUP BY current_urn
