-- The change of grade across admitted links, by the types of the two schools.
WITH grades AS (
    SELECT urn, list(overall_effectiveness ORDER BY inspection_date, inspection_id) AS given
    FROM credited_versions
    WHERE is_own AND inspection_date IS NOT NULL AND overall_effectiveness IN (1, 2, 3, 4)
    GROUP BY urn
), schools AS (
    SELECT urn, establishment_type_group, given FROM register_load LEFT JOIN grades USING (urn)
), changes AS (
    SELECT a.establishment_type_group AS from_group, b.establishment_type_group AS to_group,
           b.given[1] - a.given[-1] AS change
    FROM link_verdicts l JOIN schools a ON a.urn = l.urn JOIN schools b ON b.urn = l.link_urn
    WHERE admitted
)
SELECT from_group, to_group, count(*) AS links, count(change) AS compared,
       count(*) FILTER (change < 0) AS improved, count(*) FILTER (change = 0) AS unchanged,
       count(*) FILTER (change > 0) AS declined, avg(change) AS mean_change
FROM changes
GROUP BY ALL
