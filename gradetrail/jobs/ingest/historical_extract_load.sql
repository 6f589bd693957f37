-- The numbered rows of the historical extract in the canonical columns.
WITH trimmed AS (
    SELECT row_no, urn, nullif(trim(COLUMNS(* EXCLUDE (row_no, urn)), ' '), '') FROM historical_rows
), parsed AS (
    SELECT row_no, urn, inspection_number, inspection_type, category,
           regexp_extract(COLUMNS('^(laestab|overall|sixth|early|how|quality|behaviour|leader)'),
                          '^(-?[0-9]+)(\.[0-9]+)?$', 1),
           regexp_extract(COLUMNS('_date$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    FROM trimmed
    WHERE inspection_number IS NOT NULL
)
SELECT row_no, urn, try_cast(laestab AS BIGINT) AS laestab,
       'ITS' || inspection_number AS inspection_id, inspection_type,
       try_cast(if(inspection_end_date >= '0001', inspection_end_date, NULL) AS DATE)
           AS inspection_date,
       try_cast(if(first_published_date >= '0001', first_published_date, NULL) AS DATE)
           AS publication_date,
       try_cast(overall_effectiveness AS INT) AS overall_effectiveness, category,
       try_cast(sixth_form_provision AS INT) AS x16_to_19_study_programmes_where_applicable,
       try_cast(early_years_provision AS INT) AS early_years_provision_where_applicable,
       try_cast(how_well_do_pupils_achieve AS INT) AS outcomes_for_children_and_learners,
       try_cast(quality_of_teaching AS INT) AS quality_of_teaching_learning_and_assessment,
       try_cast(behaviour_and_safety_of_pupils AS INT)
           AS personal_development_behaviour_and_welfare,
       try_cast(leadership_and_management AS INT) AS effectiveness_of_leadership_and_management,
       '9' AS is_safeguarding_effective,
       9 AS quality_of_education, 9 AS personal_development, 9 AS behaviour_and_attitudes,
       NULL::BIGINT AS urn_at_time_of_latest_full_inspection,
       NULL::BIGINT AS laestab_at_time_of_latest_full_inspection
FROM parsed
