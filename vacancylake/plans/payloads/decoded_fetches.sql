-- Each detail payload once, with its facts and its reject reason.
WITH nested AS (
    SELECT *,
        ad ->> '$.position' AS title,
        ad ->> '$.employerName' AS employer_name,
        coalesce(nullif(ad ->> '$.highlights.salaryFrom', ''), '0') AS lower_text,
        coalesce(nullif(ad ->> '$.highlights.salaryTo', ''), '0') AS upper_text,
        (ad ->> '$.highlights.ratePer') IS DISTINCT FROM 'MONTHLY' AS is_hourly_rate,
        ad ->> '$.highlights.remoteWork' AS remote_text,
        [ad ->> '$.settings.dateStart', ad ->> '$.settings.dateTo'] AS date_texts,
        json_extract(
            document,
            '/pageProps/locations/countries/' || (ad ->> '$.highlights.location.countryId')
        ) AS country,
        country ->> '$.iso' AS country_code,
        ad ->> '$.highlights.location.townId' AS town_id,
        [town ->> '$.name' FOR town IN json_extract(document, '$.pageProps.locations.towns[*]')
            IF (town ->> '$.id') = town_id][1] AS city_name
    FROM fetched_ads
    WHERE feed = 'nested'
), flat AS (
    SELECT *,
        ad ->> '$.profesija' AS title,
        ad ->> '$.uznemums' AS employer_name,
        string_split(ad ->> '$.alga_no_lidz', '-')[1] AS lower_text,
        string_split(ad ->> '$.alga_no_lidz', '-')[-1] AS upper_text,
        ad ->> '$.ir_attalinati_veicams_darbs' AS remote_text,
        [ad ->> '$.publicesanas_datums', ad ->> '$.aktuala_lidz'] AS date_texts,
        [regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FOR piece IN string_split(ad ->> '$.adrese', ',')] AS address,
        address[1] AS country_code,
        if(contains(address[3], 'LV-'), address[4], address[3]) AS city_name
    FROM fetched_ads
    WHERE feed = 'flat'
), typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, ' *-?\d+(\.\d+)? *') THEN try_cast(trim(t) AS DOUBLE) END
            FOR t IN [lower_text, upper_text]] AS bounds,
        [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                || '(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - coalesce(
                    try_cast(ltrim(regexp_extract(t, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
                    INTERVAL 0 SECOND
                )
            END FOR t IN date_texts] AS dates
    FROM (SELECT * FROM nested UNION ALL BY NAME SELECT * FROM flat)
)
SELECT seq, website, feed, web_id, fetched_at, ad, title, employer_name,
    bounds[1] AS salary_min,
    if(feed = 'nested' AND bounds[2] = 0, bounds[1], bounds[2]) AS salary_max,
    is_hourly_rate,
    coalesce(remote_text NOT IN ('', 'false', '0', '0.0'), false) AS remote,
    dates[1] AS published,
    dates[2] AS expires,
    country_code,
    city_name,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 OR body IS NULL THEN 'fetch_failed'
        WHEN document IS NULL THEN 'bad_json'
        WHEN ad IS NULL THEN 'id_not_in_payload'
        WHEN feed = 'nested' AND country IS NULL THEN 'unknown_country'
        WHEN list_count(bounds) < 2 THEN 'bad_salary'
        WHEN list_count(dates) < 2 THEN 'bad_date'
    END AS reason
FROM typed
