-- The schools that enter and leave the extracts in each period.
WITH periods AS (
    SELECT period_end, row_number() OVER (ORDER BY period_end) AS n
    FROM data_tabs
    GROUP BY period_end
), seen AS (
    SELECT DISTINCT urn, n, min(n) OVER (PARTITION BY urn) AS first_n
    FROM monthly_rows JOIN data_tabs USING (sheet_id) JOIN periods USING (period_end)
    WHERE urn IS NOT NULL
), moves AS (
    SELECT coalesce(later.n, earlier.n + 1) AS n, later.first_n,
           earlier.urn IS NOT NULL AS was_listed
    FROM seen later FULL JOIN seen earlier ON earlier.urn = later.urn AND earlier.n + 1 = later.n
)
SELECT period_end, count(first_n) AS listed, count(*) FILTER (first_n = n) AS first_seen,
       count(*) FILTER (first_n < n AND NOT was_listed) AS returned,
       count(*) FILTER (first_n IS NULL AND was_listed) AS dropped
FROM periods LEFT JOIN moves USING (n)
GROUP BY period_end
