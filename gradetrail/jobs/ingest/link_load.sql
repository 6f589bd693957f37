-- The typed lines of the link file.
WITH parsed AS (
    SELECT *, try_strptime(regexp_extract(link_established_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'),
                           '%d-%m-%Y')::DATE AS established
    FROM establishment_links
)
SELECT line_no, urn, link_urn, nullif(link_type, 'NA') AS link_type,
       if(year(established) > 0, established, NULL) AS link_established_date
FROM parsed
