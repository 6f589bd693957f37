-- The inspections that schools take over from their predecessors.
SELECT urn, inspection_id, inspection_urn, hops, inspection_date, publication_date,
       overall_effectiveness
FROM history_entries
WHERE kind = 'inherited'
