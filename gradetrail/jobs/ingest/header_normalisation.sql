-- Every header as a snake-case name that is numbered where it repeats within its tab.
WITH entries AS (
    SELECT sheet_id, generate_subscripts(headers, 1)::INT AS "position", unnest(headers) AS header
    FROM workbook_sheets
), snaked AS (
    SELECT *, regexp_replace(replace(header, '''', ''), '([a-z])([A-Z])', '\1_\2', 'g') AS split,
           lower(trim(regexp_replace(split, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS snake
    FROM entries
), named AS (
    SELECT *, CASE WHEN coalesce(snake, '') = '' THEN 'x' || "position"
                   WHEN regexp_matches(snake, '^[0-9]') THEN 'x' || snake
                   ELSE snake END AS name
    FROM snaked
)
SELECT sheet_id, "position", header,
       name || coalesce('_' || nullif(row_number() OVER uses, 1), '') AS column_name
FROM named
WINDOW uses AS (PARTITION BY sheet_id, name ORDER BY "position")
