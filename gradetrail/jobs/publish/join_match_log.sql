-- The rows on both sides of each of the daily job's joins, and those without a partner.
WITH own AS (FROM inspected_school WHERE is_own),
lefts (join_name, urn, id) AS (
    SELECT 'link_lines', urn, '' FROM link_load WHERE contains(link_type, 'Succ')
    UNION ALL SELECT 'earlier_school', urn, '' FROM link_resolution
    UNION ALL SELECT 'later_school', link_urn, '' FROM link_resolution
    UNION ALL SELECT 'listed_school', urn, '' FROM canonical_inspections
    UNION ALL SELECT 'attribution', 0, inspection_id FROM canonical_inspections
    UNION ALL SELECT 'inheritance', link_urn, '' FROM predecessor_table
    UNION ALL SELECT 'coverage', urn, inspection_id FROM canonical_inspections
    UNION ALL SELECT 'status', urn, '' FROM inspection_history
), rights (join_name, urn, id) AS (
    SELECT 'link_lines', link_urn, '' FROM link_load WHERE contains(link_type, 'Pred')
    UNION ALL
    SELECT unnest(['earlier_school', 'later_school', 'listed_school', 'status']), urn, ''
    FROM register_load
    UNION ALL SELECT 'attribution', 0, inspection_id FROM own
    UNION ALL SELECT 'inheritance', urn, '' FROM own
    UNION ALL SELECT 'coverage', urn, inspection_id FROM own
    UNION ALL SELECT 'coverage', urn, inspection_id FROM inherited_inspections
), joined AS (
    SELECT l.join_name AS on_left, r.join_name AS on_right
    FROM lefts l
    FULL JOIN rights r ON l.join_name = r.join_name AND l.urn IS NOT DISTINCT FROM r.urn
        AND l.id = r.id
)
SELECT name AS join_name,
       (SELECT count(*) FROM lefts l WHERE l.join_name = name) AS left_rows,
       (SELECT count(*) FROM rights r WHERE r.join_name = name) AS right_rows,
       (SELECT count(*) FROM joined WHERE on_left = name AND on_right IS NULL) AS left_unmatched,
       (SELECT count(*) FROM joined WHERE on_right = name AND on_left IS NULL) AS right_unmatched,
       (SELECT count(*) FROM joined WHERE on_left = name AND on_right = name) AS matched_pairs
FROM unnest(['link_lines', 'earlier_school', 'later_school', 'listed_school', 'attribution',
             'inheritance', 'coverage', 'status']) AS names (name)
