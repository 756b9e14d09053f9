SELECT
    file_id, record_pos, 'gid://shop/Order/' || (r ->> 'id') AS order_id,
    '#' || (r ->> 'order_number') AS name, (r ->> 'created_at')::TIMESTAMPTZ AS created_at,
    left(r ->> 'created_at', 10)::DATE AS created_date,
    (r ->> 'cancelled_at')::TIMESTAMPTZ AS cancelled_at,
    r ->> 'financial_status' AS financial_status, r ->> 'fulfillment_status' AS fulfillment_status,
    r ->> 'currency' AS currency, r ->> 'tags' AS tags_raw,
    coalesce(len([t FOR t IN string_split(r ->> 'tags', ',') IF trim(t, blanks) <> '']), 0)
        AS tag_count,
    (r ->> 'subtotal_price')::DECIMAL AS subtotal,
    coalesce(json_array_length(r, '$.line_items'), 0) AS line_count,
    coalesce(list_sum((r ->> '$.line_items[*].quantity')::BIGINT[]), 0) AS units,
    coalesce(list_sum((r ->> '$.line_items[*].tax_lines[*].price')::DECIMAL[]), 0) AS line_tax,
    coalesce(list_sum((r ->> '$.line_items[*].discount_allocations[*].amount')::DECIMAL[]), 0)
        AS line_discounts,
    coalesce(list_sum((r ->> '$.line_items[*].duties[*].price')::DECIMAL[]), 0) AS duties,
    coalesce(list_sum((r ->> '$.shipping_lines[*].price')::DECIMAL[]), 0) AS total_shipping,
    coalesce(list_sum((r ->> '$.shipping_lines[*].tax_lines[*].price')::DECIMAL[]), 0)
        AS shipping_tax
FROM {{page_records}}, {{white_space}} AS white_space(blanks)
WHERE kind = 'orders_rest'
