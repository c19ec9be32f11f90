SELECT published::DATE - to_days(age::INTEGER) AS window_start, skill,
    published::DATE + to_days(7 - age::INTEGER) AS window_end,
    count(*) AS ads, count(*) FILTER (remote) AS remote_ads
FROM vacancy_skills, range(7) AS ages(age)
WHERE published IS NOT NULL
GROUP BY ALL
