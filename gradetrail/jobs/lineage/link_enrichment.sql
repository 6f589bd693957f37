-- Each candidate link with the register's details of both schools.
SELECT l.*,
       a.establishment_name AS urn_name, a.establishment_status AS urn_status,
       a.reason_establishment_closed AS urn_reason_establishment_closed,
       a.close_date AS urn_close_date, a.phase_of_education AS urn_phase_of_education,
       a.statutory_low_age AS urn_statutory_low_age, a.statutory_high_age AS urn_statutory_high_age,
       b.establishment_name AS link_name, b.establishment_status AS link_status,
       b.reason_establishment_opened AS link_reason_establishment_opened,
       b.open_date AS link_open_date, b.close_date AS link_close_date,
       b.phase_of_education AS link_phase_of_education,
       b.statutory_low_age AS link_statutory_low_age,
       b.statutory_high_age AS link_statutory_high_age
FROM link_resolution l
LEFT JOIN register_load a ON a.urn = l.urn
LEFT JOIN register_load b ON b.urn = l.link_urn
