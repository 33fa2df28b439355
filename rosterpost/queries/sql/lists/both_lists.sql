SELECT own.* EXCLUDE (row_no), other.email AS other_email
FROM base_rows own
LEFT JOIN base_rows other ON other.member_id = own.member_id AND other.list_name <> own.list_name
