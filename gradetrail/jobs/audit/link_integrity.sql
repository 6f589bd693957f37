-- Every problem of every line of the link file.
WITH judged AS (
    SELECT l.*, if(l.urn IS NULL OR l.link_urn IS NULL, ['missing_end'], [
        if(l.urn = l.link_urn, 'self_link', NULL),
        if(l.urn NOT IN (SELECT urn FROM establishments)
           OR l.link_urn NOT IN (SELECT urn FROM establishments), 'unknown_school', NULL),
        if(l.line_no > min(l.line_no) OVER (PARTITION BY l.urn, l.link_urn, l.link_type),
           'repeated', NULL),
        if(contains(l.link_type, 'Succ') AND NOT contains(coalesce(replies, ''), 'Pred')
           OR contains(l.link_type, 'Pred') AND NOT contains(coalesce(replies, ''), 'Succ'),
           'one_sided', NULL)
    ]) AS problems
    FROM link_load l
    LEFT JOIN (
        SELECT urn, link_urn, string_agg(link_type, '|') AS replies FROM link_load GROUP BY ALL
    ) r ON r.urn = l.link_urn AND r.link_urn = l.urn
)
SELECT * FROM (SELECT line_no, unnest(problems) AS problem, urn, link_urn FROM judged)
WHERE problem IS NOT NULL
