-- Where school and publication date fail as a key of the history.
SELECT urn, publication_date,
       if(urn IS NULL OR publication_date IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count, count(DISTINCT overall_effectiveness)::INT AS grade_count,
       arg_min(inspection_id, history_order) AS leading_inspection_id
FROM inspection_history
GROUP BY urn, publication_date
HAVING row_count > 1 OR problem = 'null_key'
