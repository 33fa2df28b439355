SELECT
    row_number() OVER (
        ORDER BY row_no, policy_group, work_address, work_city, work_county, work_site_code, field_office
    ) AS position,
    * EXCLUDE (list_name, row_no)
FROM base_rows WHERE list_name = 'work'
QUALIFY position <= 5
