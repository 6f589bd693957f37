-- The canonical columns: how each is read, whether a tab must have it, and its default.
SELECT * FROM (VALUES
    ('laestab', 'bigint', true, NULL),
    ('inspection_id', 'text', true, NULL),
    ('inspection_type', 'text', true, NULL),
    ('inspection_date', 'date', true, NULL),
    ('publication_date', 'date', false, NULL),
    ('overall_effectiveness', 'int', true, NULL),
    ('category', 'text', true, NULL),
    ('x16_to_19_study_programmes_where_applicable', 'int', true, NULL),
    ('early_years_provision_where_applicable', 'int', true, NULL),
    ('outcomes_for_children_and_learners', 'int', false, '9'),
    ('quality_of_teaching_learning_and_assessment', 'int', false, '9'),
    ('personal_development_behaviour_and_welfare', 'int', false, '9'),
    ('effectiveness_of_leadership_and_management', 'int', true, NULL),
    ('is_safeguarding_effective', 'text', false, '9'),
    ('quality_of_education', 'int', false, '9'),
    ('personal_development', 'int', false, '9'),
    ('behaviour_and_attitudes', 'int', false, '9'),
    ('urn_at_time_of_latest_full_inspection', 'bigint', false, NULL),
    ('laestab_at_time_of_latest_full_inspection', 'bigint', false, NULL)
) AS c(canonical_name, kind, is_required, if_absent)
