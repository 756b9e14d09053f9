SELECT DISTINCT code, file_name
FROM {{checked_feed}} JOIN {{file_ages}} USING (file_name)
WHERE age = 1 AND code <> ''
