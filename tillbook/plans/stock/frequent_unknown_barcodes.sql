SELECT barcode, count(*) AS estimated_rows, sum(count(*)) OVER () AS unknown_rows
FROM {{valid_feed}}
WHERE NOT is_known
GROUP BY barcode
QUALIFY estimated_rows * 100 >= unknown_rows
