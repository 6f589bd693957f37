-- Why each leftover is not inherited, from a breadth-first search that keeps whole routes.
WITH RECURSIVE reached(start, urn, route) USING KEY (start, urn) AS (
    SELECT DISTINCT urn, urn, []::STRUCT(link_urn BIGINT, urn BIGINT, failed_rule INT)[]
    FROM link_verdicts
    UNION ALL
    SELECT r.start, l.link_urn, min(list_append(
        r.route, {'link_urn': l.link_urn, 'urn': l.urn, 'failed_rule': l.failed_rule}))
    FROM reached r
    JOIN link_verdicts l ON l.urn = r.urn
    ANTI JOIN recurring.reached seen ON seen.start = r.start AND seen.urn = l.link_urn
    GROUP BY r.start, l.link_urn
), routes AS (
    SELECT start, urn, len(route)::INT AS hops,
           [link FOR link IN route IF link.failed_rule IS NOT NULL][1] AS blocked
    FROM reached
)
SELECT l.urn, l.inspection_id, l.inspection_urn,
       CASE WHEN there.blocked IS NOT NULL THEN 'rejected_link'
            WHEN there.hops IS NOT NULL THEN 'ring'
            WHEN back.hops IS NOT NULL THEN 'reversed'
            WHEN ours.family_id = theirs.family_id THEN 'same_family'
            ELSE 'unlinked' END AS cause,
       there.hops, there.blocked.urn AS blocked_urn, there.blocked.link_urn AS blocked_link_urn,
       there.blocked.failed_rule AS failed_rule
FROM leftover_inspections l
LEFT JOIN routes there ON there.start = l.inspection_urn AND there.urn = l.urn
LEFT JOIN routes back ON back.start = l.urn AND back.urn = l.inspection_urn
LEFT JOIN school_families ours ON ours.urn = l.urn
LEFT JOIN school_families theirs ON theirs.urn = l.inspection_urn
WHERE l.urn IS NOT NULL AND l.inspection_urn IS NOT NULL
