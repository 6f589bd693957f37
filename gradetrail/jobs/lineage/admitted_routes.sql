-- Every school that admitted links lead to from each school, one link at a time.
WITH RECURSIVE routes AS (
    SELECT urn AS earlier, link_urn AS later, 1 AS hops FROM link_verdicts WHERE admitted
    UNION ALL
    SELECT earlier, link_urn, hops + 1
    FROM routes JOIN link_verdicts ON urn = later AND admitted
    WHERE later != earlier
)
SELECT * FROM routes
