-- Every valid cost row with every item that it selects.
SELECT DISTINCT c.*, inventory_item_id
FROM {{cost_rows}} AS c
JOIN (SELECT inventory_item_id, string_split(sku, '-') AS segments FROM catalog_variants)
    ON array_to_string(segments[:-2], '-') = style_color
WHERE verdict = 'valid' AND len(segments) >= 3 AND ends_with(segments[-1], dim)
