-- The runs of equal name, status and close date of each school.
WITH states AS (
    SELECT urn, changed_at, establishment_name, establishment_status, close_date,
           if(change_type = 'delete', 'absent',
              json_array(establishment_name, establishment_status, close_date)::VARCHAR) AS state
    FROM register_entries
    QUALIFY row_number() OVER (PARTITION BY urn, changed_at ORDER BY update_id DESC) = 1
), run_starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY urn ORDER BY changed_at NULLS FIRST)
), runs AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY urn ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM run_starts
)
SELECT urn, row_number() OVER (PARTITION BY urn ORDER BY changed_at NULLS FIRST)::INT AS version_no,
       establishment_name, establishment_status, close_date, changed_at AS valid_from, valid_to
FROM runs
WHERE state != 'absent'
