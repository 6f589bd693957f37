-- What the historical and the monthly extracts cover, and where they disagree, per year.
WITH h AS (
    FROM historical_extract_load WHERE urn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY urn, inspection_id ORDER BY row_no) = 1
), m AS (
    FROM monthly_clean JOIN data_tabs USING (sheet_id) WHERE urn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY urn, inspection_id ORDER BY file_name, sheet_no, sheet_id, row_no) = 1
)
SELECT year(coalesce(h.inspection_date, m.inspection_date))::INT AS inspection_year,
       count(*) FILTER (m.row_no IS NULL) AS historical_only,
       count(*) FILTER (h.row_no IS NULL) AS monthly_only,
       count(*) FILTER (h.row_no IS NOT NULL AND m.row_no IS NOT NULL) AS in_both,
       count(*) FILTER (h.inspection_date != m.inspection_date) AS date_conflicts,
       count(*) FILTER (h.overall_effectiveness != m.overall_effectiveness) AS grade_conflicts
FROM h FULL JOIN m USING (urn, inspection_id)
GROUP BY 1
