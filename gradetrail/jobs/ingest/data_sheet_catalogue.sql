-- Each data tab with its numbers of headers and of distinct rows.
SELECT sheet_id, file_name, sheet_name, period_end,
       coalesce(len(headers), 0)::INT AS header_count,
       (SELECT count(DISTINCT row_no) FROM monthly_rows WHERE sheet_id = t.sheet_id) AS row_count
FROM data_tabs t
