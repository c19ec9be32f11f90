SELECT *, lower(regexp_replace(
    concat(' ', title, ' ', description, ' '), '[\s\v\x85\pZ();:,\[\]/{}<>?!.]+', ' ', 'g'
)) AS cleaned
FROM vacancies
