-- Every version of every inspection, with its place in source order and its rank in both steps.
WITH stacked AS (
    SELECT 0 AS source_no, file_name, sheet_no, m.*
    FROM monthly_clean m JOIN data_tabs USING (sheet_id)
    UNION ALL BY NAME
    SELECT 1 AS source_no, * FROM historical_extract_load
), recoded AS (
    SELECT row_number() OVER (ORDER BY source_no, file_name, sheet_no, sheet_id, row_no) AS place,
           source_no, sheet_id, row_no, urn, overall_effectiveness, category,
           COLUMNS('^(laestab|urn_at|inspection_|publication_|is_safeguarding)'),
           CASE COLUMNS('^(x16|early|outcomes|quality|personal|effectiveness|behaviour)')
               WHEN 0 THEN 9
               ELSE COLUMNS('^(x16|early|outcomes|quality|personal|effectiveness|behaviour)') END
    FROM stacked
), summed AS (
    SELECT *, outcomes_for_children_and_learners::BIGINT
              + quality_of_teaching_learning_and_assessment
              + personal_development_behaviour_and_welfare + quality_of_education
              + personal_development + behaviour_and_attitudes AS rating_sum
    FROM recoded
), per_inspection AS (
    SELECT *, row_number() OVER (
        PARTITION BY urn, inspection_id
        ORDER BY rating_sum NULLS LAST, inspection_date DESC NULLS LAST, place) AS rank_of_id
    FROM summed
)
SELECT *, row_number() OVER (
    PARTITION BY urn, inspection_date, rank_of_id = 1
    ORDER BY rating_sum NULLS LAST, publication_date DESC NULLS LAST, place) AS rank_of_day
FROM per_inspection
