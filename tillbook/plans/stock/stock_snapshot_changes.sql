SELECT
    barcode, max(quantity) FILTER (age = 2) AS old_quantity,
    max(quantity) FILTER (age = 1) AS new_quantity,
    CASE WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'removed'
         ELSE 'changed' END AS change
FROM {{file_levels}} JOIN {{file_ages}} USING (file_name)
GROUP BY barcode
HAVING old_quantity IS DISTINCT FROM new_quantity
