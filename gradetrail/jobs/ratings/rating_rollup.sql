-- Current ratings counted per authority, per region and nationally.
SELECT CASE grouping(region_name, la_name) WHEN 0 THEN 'authority' WHEN 1 THEN 'region'
            ELSE 'national' END AS level,
       region_name, la_name, count(*) AS schools,
       count(*) FILTER (overall_effectiveness = 1) AS grade_1,
       count(*) FILTER (overall_effectiveness = 2) AS grade_2,
       count(*) FILTER (overall_effectiveness = 3) AS grade_3,
       count(*) FILTER (overall_effectiveness = 4) AS grade_4,
       schools - grade_1 - grade_2 - grade_3 - grade_4 AS unrated,
       (grade_1 + grade_2) / nullif(schools - unrated, 0) AS good_share
FROM current_ratings
GROUP BY ROLLUP (region_name, la_name)
