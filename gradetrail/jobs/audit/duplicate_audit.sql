-- Each dropped version with the winner of its group.
WITH lost AS (
    SELECT l.*, 1 AS dropped_at, w.place AS winner
    FROM ranked_versions l
    JOIN ranked_versions w ON w.urn IS NOT DISTINCT FROM l.urn AND w.inspection_id = l.inspection_id
    WHERE l.rank_of_id > 1 AND w.rank_of_id = 1
    UNION ALL
    SELECT l.*, 2, w.place
    FROM ranked_versions l
    JOIN winning_versions w ON w.urn IS NOT DISTINCT FROM l.urn
        AND w.inspection_date IS NOT DISTINCT FROM l.inspection_date
    WHERE l.rank_of_id = 1 AND l.rank_of_day > 1
)
SELECT if(l.source_no = 0, 'monthly', 'historical') AS source, l.sheet_id, l.row_no, l.urn,
       l.inspection_id, l.rating_sum, dropped_at, w.sheet_id AS kept_sheet_id,
       w.row_no AS kept_row_no, w.inspection_id AS kept_inspection_id
FROM lost l JOIN ranked_versions w ON w.place = l.winner
