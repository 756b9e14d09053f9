SELECT
    variant_id, inventory_item_id, sku,
    CASE WHEN coalesce(trim(sku, {{white_space}}), '') = '' THEN 'no_sku'
         WHEN len(string_split(sku, '-')) < 3 THEN 'malformed_sku'
         WHEN regexp_extract(sku, '(?s)^(.*)-', 1)
             IN (SELECT style_color FROM {{cost_rows}} WHERE verdict = 'valid')
             THEN 'size_not_listed'
         ELSE 'style_not_listed' END AS reason
FROM {{current_variants}} ANTI JOIN {{cost_import}} USING (inventory_item_id)
