-- The register's entries and those of its updates, typed. An entry of the cut has no update_id.
WITH raw AS (
    SELECT * FROM establishments UNION ALL BY NAME SELECT DISTINCT * FROM register_updates
), parsed AS (
    SELECT urn, update_id, change_type, changed_at, received_at,
           nullif(COLUMNS('_name$|postcode'), 'NA'),
           try_cast(regexp_extract(trim(COLUMNS('_code$|_age$'), ' '), '^(-?[0-9]+)(\.[0-9]+)?$', 1)
                    AS INT),
           try_strptime(regexp_extract(COLUMNS('_date$'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'),
                        '%d-%m-%Y')::DATE
    FROM raw
)
SELECT urn, establishment_name,
       if(year(open_date) > 0, open_date, NULL) AS open_date,
       if(year(close_date) > 0, close_date, NULL) AS close_date,
       reason_establishment_closed_code AS reason_establishment_closed,
       reason_establishment_opened_code AS reason_establishment_opened,
       establishment_status_name AS establishment_status,
       establishment_type_group_name AS establishment_type_group,
       phase_of_education_name AS phase_of_education,
       type_of_establishment_name, establishment_status_code, statutory_low_age, statutory_high_age,
       la_name, region_name, postcode, update_id, change_type, changed_at
FROM parsed
