-- One row per loaded monthly row and canonical column: its text, and what of that is readable.
SELECT sheet_id, row_no, urn, period_end, canonical_name, "position" IS NULL AS is_absent,
       nullif(nullif(nullif(trim(cells["position"], ' '), ''), 'NA'), 'NULL') AS cell,
       regexp_extract(cell, '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS digits,
       regexp_extract(cell, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS iso,
       CASE WHEN is_absent THEN if_absent
            WHEN kind = 'text' THEN cell
            WHEN kind = 'int' THEN try_cast(digits AS INT)::VARCHAR
            WHEN kind = 'bigint' THEN try_cast(digits AS BIGINT)::VARCHAR
            WHEN iso >= '0001' THEN try_cast(iso AS DATE)::VARCHAR END AS reading
FROM (SELECT DISTINCT * FROM monthly_rows) JOIN tab_columns USING (sheet_id)
