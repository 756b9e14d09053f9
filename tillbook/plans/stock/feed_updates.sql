-- Every valid row with every item that it sets.
SELECT DISTINCT f.*, inventory_item_id
FROM {{valid_feed}} AS f JOIN catalog_variants USING (barcode)
WHERE is_known
