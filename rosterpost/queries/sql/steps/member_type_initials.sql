SELECT row_no, initials AS member_type FROM jobs
