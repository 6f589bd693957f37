-- The first of the nine rules that rejects each candidate link.
WITH to_rule_4 AS (
    SELECT *, CASE
        WHEN coalesce(urn_status = 'Open', true) OR coalesce(link_status = 'Proposed to open', true)
            THEN 1
        WHEN urn_close_date - link_open_date > 365 THEN 2
        WHEN regexp_matches(lower(concat_ws(' ', successor_link_type, predecessor_link_type)),
                            'amal|merg|split') THEN 3
        WHEN 1 IN (urn_reason_establishment_closed, link_reason_establishment_opened) THEN 4
    END AS by_4
    FROM link_enrichment JOIN primary_conversion_flags USING (urn, link_urn)
), to_rule_5 AS (
    SELECT *, coalesce(by_4, if(count(*) OVER (PARTITION BY urn, by_4) > 1, 5, NULL)) AS by_5
    FROM to_rule_4
), to_rule_9 AS (
    SELECT urn, link_urn, coalesce(by_5, CASE
        WHEN count(*) OVER (PARTITION BY link_urn, by_5) > 1 THEN 6
        WHEN urn = link_urn THEN 7
        WHEN infant_to_primary OR junior_to_primary THEN 8
        WHEN primary_merge THEN 9 END) AS failed_rule
    FROM to_rule_5
)
SELECT *, failed_rule IS NULL AS admitted FROM to_rule_9
