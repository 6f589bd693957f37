-- Whether a link turns an infant or junior school into a primary school, by ages or by name.
WITH named AS (
    SELECT *, lower(urn_name) AS a, lower(link_name) AS b,
           regexp_split_to_array(a, '[^\pL\p{Nd}_]+') AS a_words,
           regexp_split_to_array(b, '[^\pL\p{Nd}_]+') AS b_words
    FROM link_enrichment
)
SELECT urn, link_urn,
       coalesce(urn_phase_of_education = 'Primary' AND urn_statutory_high_age <= 9
                AND link_statutory_high_age > 9, false) AS infant_to_primary,
       coalesce(link_phase_of_education = 'Primary' AND urn_statutory_low_age >= 7
                AND link_statutory_low_age < 7, false) AS junior_to_primary,
       coalesce(regexp_matches(a, 'infant|first|lower')
                    != (regexp_matches(a, 'junior|upper') OR list_contains(a_words, 'middle'))
                AND NOT list_contains(a_words, 'primary') AND list_contains(b_words, 'primary')
                AND NOT regexp_matches(b, 'infant|first|junior'), false) AS primary_merge
FROM named
