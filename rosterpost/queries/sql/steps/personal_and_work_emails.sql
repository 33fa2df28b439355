SELECT member_id, email, other_email FROM personal_list
