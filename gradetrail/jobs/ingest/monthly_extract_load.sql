-- The rows of all data tabs in the canonical columns.
WITH gathered AS (
    SELECT sheet_id, row_no, urn, map_from_entries(list((canonical_name, reading))) AS c,
           bool_or(is_absent AND canonical_name = 'publication_date') AS undated
    FROM monthly_cells
    GROUP BY ALL
)
SELECT sheet_id, row_no, urn,
       c['laestab']::BIGINT AS laestab,
       c['inspection_id'] AS inspection_id,
       c['inspection_type'] AS inspection_type,
       c['inspection_date']::DATE AS inspection_date,
       if(undated, c['inspection_date'], c['publication_date'])::DATE AS publication_date,
       c['overall_effectiveness']::INT AS overall_effectiveness,
       c['category'] AS category,
       c['x16_to_19_study_programmes_where_applicable']::INT
           AS x16_to_19_study_programmes_where_applicable,
       c['early_years_provision_where_applicable']::INT AS early_years_provision_where_applicable,
       c['outcomes_for_children_and_learners']::INT AS outcomes_for_children_and_learners,
       c['quality_of_teaching_learning_and_assessment']::INT
           AS quality_of_teaching_learning_and_assessment,
       c['personal_development_behaviour_and_welfare']::INT
           AS personal_development_behaviour_and_welfare,
       c['effectiveness_of_leadership_and_management']::INT
           AS effectiveness_of_leadership_and_management,
       c['is_safeguarding_effective'] AS is_safeguarding_effective,
       c['quality_of_education']::INT AS quality_of_education,
       c['personal_development']::INT AS personal_development,
       c['behaviour_and_attitudes']::INT AS behaviour_and_attitudes,
       c['urn_at_time_of_latest_full_inspection']::BIGINT AS urn_at_time_of_latest_full_inspection,
       c['laestab_at_time_of_latest_full_inspection']::BIGINT
           AS laestab_at_time_of_latest_full_inspection
FROM gathered
