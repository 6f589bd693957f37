-- One row per school and inspection.
SELECT urn, laestab, urn_at_time_of_latest_full_inspection AS urn_at_time_of_inspection,
       laestab_at_time_of_latest_full_inspection AS laestab_at_time_of_inspection,
       inspection_id,
       inspection_type, inspection_date, publication_date, overall_effectiveness, category,
       x16_to_19_study_programmes_where_applicable, early_years_provision_where_applicable,
       outcomes_for_children_and_learners, quality_of_teaching_learning_and_assessment,
       personal_development_behaviour_and_welfare, effectiveness_of_leadership_and_management,
       is_safeguarding_effective, quality_of_education, personal_development,
       behaviour_and_attitudes
FROM winning_versions
