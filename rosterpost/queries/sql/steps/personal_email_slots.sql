SELECT row_no, 0 AS slot, home_email AS email FROM contacts WHERE home_email IS NOT NULL
UNION ALL
SELECT row_no, 1, external_email FROM contacts WHERE external_email IS NOT NULL
