SELECT id, coalesce(array_to_string([
    lower(word) FOR word IN regexp_extract_all(title, '[\pL\pN+#]+')
    IF lower(word) NOT IN ('sia', 'as', 'oü', 'uab', 'ltd')
], ' '), '') AS name_key
FROM employers
