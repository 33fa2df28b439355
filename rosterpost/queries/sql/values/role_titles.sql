-- The position titles that set each role.
SELECT role_name, unnest(titles) AS title
FROM (VALUES
    ('president', ['Local President']),
    ('board_member', ['Local Executive Board Member']),
    ('delegate', ['Policy Committee Delegate']),
    ('steward', ['Steward']),
    ('officer', [
        'Local President', 'Local Vice-President', 'Local 1st Vice-President', 'Local 2nd Vice-President',
        'Local Executive Vice President', 'Local Secretary', 'Local Secretary-Treasurer',
        'Local Recording Secretary', 'Local Corresponding Secreatary', 'Local Treasurer'
    ])
) AS roles (role_name, titles)
