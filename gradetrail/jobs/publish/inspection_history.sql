-- The published history.
SELECT urn, inspection_urn, inspection_id,
       inspection_type, inspection_date, publication_date, overall_effectiveness, category,
       x16_to_19_study_programmes_where_applicable, early_years_provision_where_applicable,
       outcomes_for_children_and_learners, quality_of_teaching_learning_and_assessment,
       personal_development_behaviour_and_welfare, effectiveness_of_leadership_and_management,
       is_safeguarding_effective, quality_of_education, personal_development,
       behaviour_and_attitudes,
       establishment_status_code,
       row_number() OVER (
           PARTITION BY urn
           ORDER BY publication_date DESC NULLS LAST, kind = 'leftover', hops, place
       )::INT AS history_order
FROM history_entries
LEFT JOIN (SELECT urn, establishment_status_code FROM register_load) USING (urn)
