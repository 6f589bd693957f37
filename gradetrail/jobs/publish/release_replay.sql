-- The tag that the data had reached on each landing day.
WITH landed AS (
    SELECT landed_at::DATE AS since, inspection_date
    FROM repaired_rows JOIN data_tabs USING (sheet_id)
    UNION
    SELECT DATE '0001-01-01', inspection_date FROM historical_extract_load
), reached AS (
    SELECT landed_on, max(inspection_date) AS max_inspection_date,
           'inspections_up_to_' || lower(monthname(max_inspection_date)) || '_'
               || year(max_inspection_date) AS tag_name
    FROM (SELECT DISTINCT landed_at::DATE AS landed_on FROM data_tabs)
    LEFT JOIN landed ON since <= landed_on
    GROUP BY landed_on
), judged AS (
    SELECT *, tag_name IS NOT NULL AND landed_on = min(landed_on) OVER (PARTITION BY tag_name)
                  AS release_due
    FROM reached
)
SELECT *, release_due AND tag_name NOT IN (SELECT t.tag_name FROM release_tags t) AS missed
FROM judged
