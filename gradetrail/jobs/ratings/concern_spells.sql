-- Periods of concern, grouped by the first period after them that is not one.
WITH periods AS (
    SELECT p.*, coalesce(category IN ('SM', 'SWK'), false) AS of_concern
    FROM rating_intervals p JOIN current_urn_map USING (urn)
    WHERE number_of_links = 0
)
SELECT p.urn, min(p.valid_from) AS entered_on, arg_min(p.category, p.valid_from) AS entry_category,
       way_out.valid_from AS left_on, (way_out.valid_from - min(p.valid_from))::INT AS spell_days,
       count(*)::INT AS periods, way_out.overall_effectiveness AS exit_grade
FROM (FROM periods WHERE of_concern) p
ASOF LEFT JOIN (FROM periods WHERE NOT of_concern) way_out
    ON way_out.urn = p.urn AND p.valid_from < way_out.valid_from
GROUP BY p.urn, way_out.valid_from, way_out.overall_effectiveness
