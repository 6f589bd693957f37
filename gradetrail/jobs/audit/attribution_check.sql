-- The derived school of each inspection against the one that its listings name most often.
WITH stated AS (
    SELECT inspection_id, urn_at_time_of_latest_full_inspection AS stated_urn, count(*) AS votes
    FROM repaired_rows
    WHERE stated_urn IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY votes DESC, stated_urn) = 1
)
SELECT DISTINCT inspection_id, inspection_urn, stated_urn, coalesce(votes, 0) AS stated_rows,
       CASE WHEN stated_urn IS NULL THEN 'not_stated'
            WHEN inspection_urn IS NULL THEN 'not_derived'
            WHEN stated_urn = inspection_urn THEN 'agrees' ELSE 'differs' END AS verdict
FROM inspected_school LEFT JOIN stated USING (inspection_id)
