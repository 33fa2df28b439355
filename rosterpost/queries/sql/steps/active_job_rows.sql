SELECT row_no, member_id, job_active FROM jobs WHERE is_active
