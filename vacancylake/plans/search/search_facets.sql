WITH live AS (
    SELECT employer, website, facts, skills, summarized_description.languages AS spoken
    FROM skilled_vacancies
    JOIN stored_ads USING (id)
    WHERE expires > TIMESTAMP '2024-02-01'
), lists AS (
    SELECT employer, unnest(['website', 'country', 'city', 'remote', 'skill', 'language']) AS facet,
        unnest([[website], [facts.country_code], [facts.city_name], [facts.remote::VARCHAR], skills,
            list_distinct(spoken)]) AS items
    FROM live
), choices AS (
    SELECT employer, facet, unnest(if(len(items) > 0, items, [NULL])) AS item FROM lists
)
SELECT facet, coalesce(item, '(unknown)') AS facet_value, count(*) AS ads,
    count(DISTINCT employer) AS employers, count(*) / (SELECT count(*) FROM live) AS share
FROM choices
GROUP BY facet, facet_value
