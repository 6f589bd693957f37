-- The state of the cells per period and canonical column.
SELECT period_end, canonical_name,
       count(*) FILTER (is_absent) AS absent_count,
       count(*) FILTER (NOT is_absent AND cell IS NULL) AS empty_count,
       count(*) FILTER (cell IS NOT NULL AND reading IS NULL) AS unreadable_count,
       count(*) FILTER (cell IS NOT NULL AND reading IS NOT NULL) AS usable_count
FROM monthly_cells
GROUP BY ALL
