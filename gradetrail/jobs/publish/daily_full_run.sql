-- The size of each published file, with the release decision.
SELECT *, (SELECT tag_name FROM release_decision) AS tag_name,
       (SELECT is_new FROM release_decision) AS is_new
FROM (
    SELECT 'history' AS output_name, count(*) AS row_count, count(DISTINCT urn) AS school_count
    FROM inspection_history
    UNION ALL SELECT 'predecessors', count(*), count(DISTINCT urn) FROM predecessor_table
    UNION ALL SELECT 'current_urn', count(*), count(DISTINCT urn) FROM current_urn_map
)
