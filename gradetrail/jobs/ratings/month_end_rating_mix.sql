-- Every operating school at every month end, counted by phase and grade.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(publication_date)), max(publication_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM inspection_history
), counted AS (
    SELECT month_end, phase_of_education,
           if(overall_effectiveness IN (1, 2, 3, 4), overall_effectiveness, NULL) AS grade,
           count(*) AS schools
    FROM month_ends
    JOIN register_load r
        ON month_end BETWEEN coalesce(open_date, month_end) AND coalesce(close_date, month_end)
    ASOF LEFT JOIN rating_intervals p ON p.urn = r.urn AND month_end >= valid_from
    GROUP BY ALL
)
SELECT *, schools / sum(schools) OVER (PARTITION BY month_end, phase_of_education) AS share
FROM counted
