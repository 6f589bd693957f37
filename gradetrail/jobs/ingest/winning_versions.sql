-- The versions that survive both steps.
SELECT * FROM ranked_versions WHERE rank_of_id = 1 AND rank_of_day = 1
