SELECT *
FROM cycled_vacancies
WHERE website IN (
    SELECT website FROM listing_payloads WHERE feed = 'flat'
    UNION SELECT website FROM detail_payloads WHERE feed = 'flat'
)
