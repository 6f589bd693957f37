-- Closed schools without a successor, against every school that opened nearby within a year.
WITH named AS (
    SELECT *, lower(trim(regexp_replace(establishment_name, '[^A-Za-z0-9]+', ' ', 'g'))) AS name
    FROM register_load
    WHERE la_name != ''
), schools AS MATERIALIZED (
    SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, len(name) - 1)]) AS grams FROM named
), measured AS MATERIALIZED (
    SELECT a.urn, b.urn AS candidate_urn,
           len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams))
               AS similarity,
           (b.open_date - a.close_date)::INT AS gap_days
    FROM schools a
    JOIN schools b ON a.la_name = b.la_name AND abs(b.open_date - a.close_date) <= 365
    WHERE a.establishment_status = 'Closed' AND a.urn NOT IN (SELECT urn FROM link_resolution)
      AND a.urn != b.urn AND len(a.grams) > 0 AND len(b.grams) > 0
)
SELECT * FROM measured WHERE similarity >= 0.5
