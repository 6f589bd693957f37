-- Inspections per month of publication and grade, each by its newest listing.
SELECT date_trunc('month', publication_date)::DATE AS publication_month, overall_effectiveness,
       count(*) AS inspections
FROM (
    FROM repaired_rows JOIN data_tabs USING (sheet_id)
    WHERE publication_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inspection_id ORDER BY landed_at DESC, sheet_id DESC, row_no DESC) = 1
)
GROUP BY ALL
