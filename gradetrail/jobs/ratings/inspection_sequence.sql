-- The graded inspections of each chain's latest school, in order.
SELECT urn, row_number() OVER in_order::INT AS seq_no, inspection_id, inspection_date,
       overall_effectiveness AS grade,
       lag(overall_effectiveness) OVER in_order AS previous_grade,
       (inspection_date - lag(inspection_date) OVER in_order)::INT AS days_since_previous,
       lead(overall_effectiveness) OVER in_order AS next_grade,
       (lead(inspection_date) OVER in_order - inspection_date)::INT AS days_to_next
FROM inspection_history JOIN current_urn_map USING (urn)
WHERE inspection_date IS NOT NULL AND overall_effectiveness IN (1, 2, 3, 4) AND number_of_links = 0
WINDOW in_order AS (PARTITION BY urn ORDER BY inspection_date, inspection_id)
