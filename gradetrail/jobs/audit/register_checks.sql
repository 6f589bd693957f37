-- Every problem of every register entry.
WITH judged AS (
    SELECT urn, [
        if(coalesce(establishment_status, '') = '', 'no_status', NULL),
        if(establishment_status = 'Closed' AND r.close_date IS NULL, 'closed_without_date', NULL),
        if(establishment_status = 'Open' AND r.close_date IS NOT NULL,
           'open_with_close_date', NULL),
        if(r.close_date < r.open_date, 'closed_before_opened', NULL),
        if(r.statutory_low_age > r.statutory_high_age, 'ages_reversed', NULL),
        if(raw.open_date NOT IN ('', 'NA') AND r.open_date IS NULL
           OR raw.close_date NOT IN ('', 'NA') AND r.close_date IS NULL, 'unreadable_date', NULL)
    ] AS problems
    FROM register_load r JOIN establishments raw USING (urn)
)
SELECT * FROM (SELECT urn, unnest(problems) AS problem FROM judged) WHERE problem IS NOT NULL
