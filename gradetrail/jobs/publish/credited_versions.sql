-- The canonical rows with the school that was inspected: the only one that closed first.
WITH ranked AS (
    SELECT v.*, close_date,
           row_number() OVER (PARTITION BY inspection_id ORDER BY close_date NULLS LAST, place) = 1
               AND count(close_date) OVER (PARTITION BY inspection_id, close_date) <= 1
               AS was_inspected
    FROM winning_versions v LEFT JOIN register_load USING (urn)
)
SELECT *, max(urn) FILTER (was_inspected) OVER (PARTITION BY inspection_id) AS inspection_urn,
       was_inspected AND urn IS NOT NULL AS is_own
FROM ranked
