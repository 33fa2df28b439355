-- The headers that each export must have; those of integer columns come first.
SELECT export_name, unnest(integers || texts) AS header, header IN integers AS is_integer
FROM (VALUES
    ('member_contacts', ['Short #', 'Job ID'], [
        'First Name', 'Last Name', 'Home Email', 'External Email', 'Work Email', 'Cell Phone',
        'Email Allowed', 'Phone Allowed'
    ]),
    ('member_jobs', ['Short #', 'Local Code', 'Agency Code'], [
        'Employee No.', 'Affiliate ID', 'Birth Date', 'Type Date', 'Home Email', 'External Email', 'Work Email',
        'Member Type', 'Bargaining Unit Code', 'Job Class Code', 'MoD Card', 'Agency Name',
        'Building Code Name', 'Job Active'
    ]),
    ('member_positions', ['Short #'], ['Position Name', 'Position Active']),
    ('member_enrolments', ['Short #'], ['Program Active']),
    ('member_addresses', ['Short #'], [
        'Address Line 1', 'City', 'State Abbr.', 'Zip Code', 'Mail Allowed', 'Bad Address', 'Last Updated On'
    ]),
    ('job_sites', ['Job ID', 'Policy Group Code'], [
        'Employee No.', 'Address Line 1', 'Job Work City Name', 'Work County Name', 'Work Site Work Site Code',
        'Field Office Name'
    ]),
    ('member_contracts', ['Short #'], ['Contract', 'Contract.1'])
) AS layouts (export_name, integers, texts)
