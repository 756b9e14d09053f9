SELECT * EXCLUDE (billing_name, shipping_name)
FROM {{legacy_order_migration}}
ORDER BY order_seq, address_no
LIMIT 1
