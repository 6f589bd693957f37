-- The monthly rows that list an inspection, with ids and types spelt one way.
SELECT * REPLACE (
    if(contains(inspection_id, 'ITS'), '', 'ITS') || inspection_id AS inspection_id,
    regexp_replace(
        inspection_type,
        '^((Non )?Exempt School Inspection following a request from provider for inspection)$',
        '\1.') AS inspection_type)
FROM monthly_extract_load
WHERE inspection_id IS NOT NULL
