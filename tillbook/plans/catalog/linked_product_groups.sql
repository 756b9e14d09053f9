WITH RECURSIVE coded AS {{coded_variants}}, reach(product_id, other) AS (
    SELECT product_id, product_id FROM catalog_variants
    UNION
    SELECT reach.product_id, far.product_id
    FROM reach JOIN coded AS near ON near.product_id = other JOIN coded AS far USING (code)
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
