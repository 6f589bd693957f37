"""Canonical inspection columns and grade codes."""

GRADES = (1, 2, 3, 4)
NOT_JUDGED = 9

# Target schema for every extract: the columns after the school's urn, with their Spark types.
EXTRACT_TYPES = {
    "laestab": "bigint",
    "inspection_id": "string",
    "inspection_type": "string",
    "inspection_date": "date",
    "publication_date": "date",
    "overall_effectiveness": "int",
    "category": "string",
    "x16_to_19_study_programmes_where_applicable": "int",
    "early_years_provision_where_applicable": "int",
    "outcomes_for_children_and_learners": "int",
    "quality_of_teaching_learning_and_assessment": "int",
    "personal_development_behaviour_and_welfare": "int",
    "effectiveness_of_leadership_and_management": "int",
    "is_safeguarding_effective": "string",
    "quality_of_education": "int",
    "personal_development": "int",
    "behaviour_and_attitudes": "int",
    "urn_at_time_of_latest_full_inspection": "bigint",
    "laestab_at_time_of_latest_full_inspection": "bigint",
}
EXTRACT_COLUMNS = tuple(EXTRACT_TYPES)

# Measures summed to score an inspection's completeness: each one that was not judged adds 9.
CORE_MEASURES = (
    "outcomes_for_children_and_learners",
    "quality_of_teaching_learning_and_assessment",
    "personal_development_behaviour_and_welfare",
    "quality_of_education",
    "personal_development",
    "behaviour_and_attitudes",
)

# All grade columns except the overall grade.
MEASURES = tuple(
    name
    for name, dtype in EXTRACT_TYPES.items()
    if dtype == "int" and name != "overall_effectiveness"
)

# Non-key inspection columns in the published history.
HISTORY_VALUES = tuple(
    name
    for name, dtype in EXTRACT_TYPES.items()
    if dtype != "bigint" and name != "inspection_id"
)

INSPECTION_KEY = ("urn", "inspection_id")

HISTORY_COLUMNS = (
    "urn",
    "inspection_urn",
    "inspection_id",
    *HISTORY_VALUES,
    "establishment_status_code",
    "history_order",
)
