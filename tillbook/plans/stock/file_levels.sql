SELECT * FROM {{valid_feed}}
WHERE barcode <> ''
QUALIFY row_number() OVER (PARTITION BY file_name, barcode ORDER BY seq DESC) = 1
