-- The best version of each school's inspection, with how often and until when it was listed.
WITH tallies AS (
    SELECT urn AS listed_urn, inspection_id AS listed_id, count(*) AS listings,
           max(period_end) AS last_period
    FROM repaired_rows JOIN data_tabs USING (sheet_id)
    GROUP BY ALL
)
SELECT urn, inspection_id,
       inspection_type, inspection_date, publication_date, overall_effectiveness, category,
       x16_to_19_study_programmes_where_applicable, early_years_provision_where_applicable,
       outcomes_for_children_and_learners, quality_of_teaching_learning_and_assessment,
       personal_development_behaviour_and_welfare, effectiveness_of_leadership_and_management,
       is_safeguarding_effective, quality_of_education, personal_development,
       behaviour_and_attitudes,
       coalesce(listings, 0) AS times_listed, last_period
FROM ranked_versions
LEFT JOIN tallies ON listed_urn IS NOT DISTINCT FROM urn AND listed_id = inspection_id
WHERE rank_of_id = 1
