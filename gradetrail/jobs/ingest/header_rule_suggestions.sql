-- The rule whose name is the fewest edits from each unknown header.
SELECT u.*, nearest.*
FROM (
    SELECT column_name, count(DISTINCT sheet_id) AS sheet_count
    FROM sheet_column_map WHERE treatment = 'unknown' GROUP BY column_name
) u
LEFT JOIN LATERAL (
    SELECT r.column_name AS nearest_name,
           levenshtein(u.column_name, r.column_name)::INT AS distance, r.canonical_name
    FROM column_rules r ORDER BY 2, 1 LIMIT 1
) nearest ON true
