-- Each inspection once, under the school that was inspected.
SELECT urn, inspection_id,
       inspection_type, inspection_date, publication_date, overall_effectiveness, category,
       x16_to_19_study_programmes_where_applicable, early_years_provision_where_applicable,
       outcomes_for_children_and_learners, quality_of_teaching_learning_and_assessment,
       personal_development_behaviour_and_welfare, effectiveness_of_leadership_and_management,
       is_safeguarding_effective, quality_of_education, personal_development,
       behaviour_and_attitudes
FROM credited_versions
WHERE is_own
