-- Each listing that gives an inspection another date or grade than the listing before.
WITH told AS (
    SELECT *, unnest(['inspection_date', 'overall_effectiveness']) AS field,
           unnest([inspection_date::VARCHAR, overall_effectiveness::VARCHAR]) AS new_value
    FROM repaired_rows JOIN data_tabs USING (sheet_id)
    WHERE urn IS NOT NULL
)
SELECT sheet_id, row_no, field, urn, inspection_id, period_end,
       lag(new_value) OVER (PARTITION BY urn, inspection_id, field
                            ORDER BY period_end, landed_at, sheet_id, row_no) AS old_value,
       new_value
FROM told
WHERE new_value IS NOT NULL
QUALIFY old_value != new_value
