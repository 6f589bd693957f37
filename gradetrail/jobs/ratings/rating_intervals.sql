-- The periods in which each history row was in force.
SELECT urn, publication_date AS valid_from,
       lead(publication_date) OVER (PARTITION BY urn ORDER BY publication_date) AS valid_to,
       inspection_id, inspection_urn, overall_effectiveness, category
FROM (
    FROM inspection_history
    WHERE urn IS NOT NULL AND publication_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY urn, publication_date ORDER BY history_order) = 1
)
