-- In how many workbooks, and from when to when, each column of interest occurs.
SELECT column_name, count(DISTINCT file_name) AS file_count,
       min(period_end) AS first_period, max(period_end) AS last_period,
       max(canonical_name) AS canonical_name,
       row_number() OVER (ORDER BY count(DISTINCT file_name), column_name)::INT AS rarity_rank
FROM sheet_column_map JOIN data_tabs USING (sheet_id)
WHERE treatment != 'ignored'
GROUP BY column_name
