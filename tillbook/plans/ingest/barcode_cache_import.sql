WITH entries AS (
    SELECT file_id, unnest(json_keys(doc)) AS barcode, unnest(doc -> '$.*')::VARCHAR AS number,
           generate_subscripts(json_keys(doc), 1) AS pos
    FROM {{landed_documents}}
    WHERE kind = 'barcode_cache'
), per_file AS (
    FROM entries
    WHERE trim(barcode, {{white_space}}) <> '' AND regexp_full_match(number, '-?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY file_id, barcode ORDER BY pos DESC) = 1
)
SELECT barcode, 'gid://shop/InventoryItem/' || arg_max(number, file_id) AS inventory_item_id,
       max(file_id) AS file_id, count(DISTINCT number) > 1 AS conflicting
FROM per_file
GROUP BY barcode
