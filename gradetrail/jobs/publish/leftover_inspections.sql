-- The listed inspections that lineage does not account for.
SELECT urn, inspection_id, inspection_urn, inspection_date, publication_date, overall_effectiveness,
       if(inspection_urn IS NULL, 'no_inspected_school', 'outside_lineage') AS reason
FROM history_entries
WHERE kind = 'leftover'
