-- Each census return with the first history row that was published by its day.
SELECT return_id, c.urn, census_date, inspection_id, inspection_urn, publication_date,
       overall_effectiveness, (census_date - publication_date)::INT AS rating_age_days
FROM census_returns c
LEFT JOIN inspection_history h ON h.urn = c.urn AND publication_date <= census_date
QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY history_order) = 1
