-- How each column of each data tab is treated.
WITH treated AS (
    SELECT h.sheet_id, h."position", h.column_name, r.canonical_name AS target,
           CASE WHEN regexp_matches(h.column_name, 'previous|short|section_8')
                     OR (r.column_name IS NOT NULL AND r.canonical_name IS NULL) THEN 'ignored'
                WHEN r.column_name IS NOT NULL THEN 'ruled'
                WHEN count(DISTINCT h.sheet_id) OVER (PARTITION BY h.column_name)
                     = (SELECT count(*) FROM data_tabs) THEN 'common'
                ELSE 'unknown' END AS kind
    FROM header_normalisation h
    JOIN data_tabs USING (sheet_id)
    LEFT JOIN column_rules r ON r.column_name = h.column_name
)
SELECT sheet_id, "position", column_name,
       CASE WHEN kind != 'ruled' THEN kind
            WHEN row_number() OVER (PARTITION BY sheet_id, kind, target ORDER BY "position") = 1
            THEN 'mapped' ELSE 'shadowed' END AS treatment,
       CASE kind WHEN 'ruled' THEN target WHEN 'common' THEN column_name END AS canonical_name
FROM treated
