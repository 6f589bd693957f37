-- The ten open schools of each authority whose latest inspection is oldest.
SELECT la_name,
       row_number() OVER (PARTITION BY la_name ORDER BY inspection_date, urn)::INT AS wait_rank,
       urn, inspection_date, (DATE '2021-01-04' - inspection_date)::INT AS days_waiting,
       overall_effectiveness
FROM current_ratings
WHERE inspection_date IS NOT NULL
QUALIFY wait_rank <= 10
