-- The share of pupils in good schools per authority and census day.
SELECT *, good_pupils / nullif(rated_pupils, 0) AS good_share
FROM (
    SELECT la_name, c.census_date, sum(pupils)::BIGINT AS pupils,
           sum(if(overall_effectiveness IN (1, 2, 3, 4), pupils, 0))::BIGINT AS rated_pupils,
           sum(if(overall_effectiveness IN (1, 2), pupils, 0))::BIGINT AS good_pupils
    FROM census_returns c
    JOIN rating_at_date USING (return_id)
    LEFT JOIN register_load r ON r.urn = c.urn
    WHERE c.census_date IS NOT NULL AND pupils > 0
    GROUP BY 1, 2
)
