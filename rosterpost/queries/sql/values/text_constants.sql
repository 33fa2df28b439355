-- The texts that mean null, and the characters that count as white space.
SELECT
    ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
     'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS tokens,
    ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks
