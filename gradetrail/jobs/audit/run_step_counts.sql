-- The size of each stage of the daily job.
WITH urns(step_no, stage, listed) AS (
              SELECT 1, 'monthly_extract_load', list(urn) FROM monthly_extract_load
    UNION ALL SELECT 2, 'monthly_clean', list(urn) FROM monthly_clean
    UNION ALL SELECT 3, 'historical_extract_load', list(urn) FROM historical_extract_load
    UNION ALL SELECT 4, 'canonical_inspections', list(urn) FROM canonical_inspections
    UNION ALL SELECT 5, 'register_load', list(urn) FROM register_load
    UNION ALL SELECT 6, 'link_load', list(urn) FROM link_load
    UNION ALL SELECT 7, 'link_resolution', list(urn) FROM link_resolution
    UNION ALL SELECT 8, 'predecessor_table', list(urn) FROM predecessor_table
    UNION ALL SELECT 9, 'current_urn_map', list(urn) FROM current_urn_map
    UNION ALL SELECT 10, 'inherited_inspections', list(urn) FROM inherited_inspections
    UNION ALL SELECT 11, 'leftover_inspections', list(urn) FROM leftover_inspections
    UNION ALL SELECT 12, 'inspection_history', list(urn) FROM inspection_history
)
SELECT stage, step_no, coalesce(len(listed), 0) AS row_count,
       coalesce(len(list_distinct(listed)), 0) AS school_count,
       coalesce(len(listed) - list_count(listed), 0) AS null_urn_rows
FROM urns
